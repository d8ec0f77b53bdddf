-- uses: cases
SELECT
    CASE grouping(year, area_name)
        WHEN 0 THEN 'year_area' WHEN 1 THEN 'year' WHEN 2 THEN 'area' ELSE 'all' END AS level,
    year,
    area_name,
    count(*) AS n_cases,
    count(*) FILTER (closed) AS n_closed,
    n_closed / n_cases * 100 AS closed_pct
FROM cases
GROUP BY CUBE (year, area_name)
HAVING n_cases > 0
