-- uses: cases
SELECT
    crm_cd_desc,
    isodow(day)::INT AS weekday,
    minute // 60 AS occ_hour,
    count(*) AS n,
    n / sum(n) OVER (PARTITION BY crm_cd_desc) AS share
FROM cases
WHERE day IS NOT NULL AND minute IS NOT NULL
GROUP BY 1, 2, 3
