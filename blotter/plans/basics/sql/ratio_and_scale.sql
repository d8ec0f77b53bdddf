-- uses: delivered
SELECT
    area_name,
    count(*) AS n_cases,
    count(*) FILTER (closed) AS n_closed,
    n_closed / n_cases * 100 AS closed_pct
FROM delivered
WHERE source = 'a'
GROUP BY area_name
