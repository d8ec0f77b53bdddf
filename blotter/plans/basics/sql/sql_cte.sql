SELECT area_name, crm_cd_desc, count(*) AS n
FROM incidents_a
GROUP BY area_name, crm_cd_desc
QUALIFY row_number() OVER (PARTITION BY area_name ORDER BY n DESC, crm_cd_desc NULLS LAST) = 1
