-- uses: cases
SELECT
    year,
    area_name,
    if(area_name IS NULL, 0, count(*) FILTER (closed) / count(*) * 100) AS closed_pct,
    row_number() OVER (PARTITION BY year ORDER BY closed_pct DESC, area_name NULLS LAST)::INT
        AS rank
FROM cases
WHERE year IS NOT NULL
GROUP BY year, area_name
QUALIFY rank <= 3
