-- uses: count_by_keys
SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, area_name NULLS LAST)::INT AS rank
FROM count_by_keys
