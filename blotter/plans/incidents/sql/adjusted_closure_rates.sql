-- uses: cases
SELECT
    year,
    area_name,
    count(*) AS n_cases,
    count(*) FILTER (closed) AS n_closed,
    sum(offence_rate) AS expected_closed,
    n_closed / nullif(expected_closed, 0) AS closure_ratio
FROM (
    SELECT *, avg(closed::INT) OVER (PARTITION BY year, crm_cd_desc) AS offence_rate
    FROM cases
    WHERE year IS NOT NULL AND area_name IS NOT NULL
)
GROUP BY year, area_name
