-- uses: delivered
SELECT
    year,
    area_name,
    count(*) AS n_cases,
    nullif(count(*) FILTER (closed AND year IS NOT NULL AND area_name IS NOT NULL), 0) AS n_closed
FROM delivered
WHERE source = 'a'
GROUP BY year, area_name
