-- uses: count_by_keys
SELECT * FROM count_by_keys
