-- uses: count_by_key
SELECT * FROM count_by_key ORDER BY n DESC, crm_cd_desc NULLS LAST LIMIT 20
