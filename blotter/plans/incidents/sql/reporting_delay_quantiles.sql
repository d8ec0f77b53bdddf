-- uses: cases
SELECT
    year,
    crm_cd_desc,
    len(delays) AS n,
    list_avg(delays) AS mean_days,
    delays[(n * 50 + 99) // 100] AS p50_days,
    delays[(n * 90 + 99) // 100] AS p90_days,
    delays[(n * 99 + 99) // 100] AS p99_days,
    delays[n] AS max_days
FROM (
    SELECT year, crm_cd_desc, list_sort(list((reported_at::DATE - day)::INT)) AS delays
    FROM cases
    WHERE reported_at::DATE >= day
    GROUP BY ALL
)
