-- uses: cases
WITH counts AS (
    SELECT area, day, count(*) AS n
    FROM cases WHERE area IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),
baselines AS (
    SELECT now.area, now.day, now.n, coalesce(past.n, 0) AS m
    FROM (SELECT *, day - unnest(range(1, 29))::INT AS earlier FROM counts) now
    LEFT JOIN counts past ON past.area = now.area AND past.day = now.earlier
    WHERE now.day >= (SELECT min(day) + 28 FROM counts)
)
SELECT
    area,
    day AS occ_date,
    n,
    avg(m) AS baseline_mean,
    stddev_pop(m) AS baseline_sd,
    n >= 3 AND 28 * n > sum(m)
        AND (28 * n - sum(m)) * (28 * n - sum(m)) > 9 * (28 * sum(m * m) - sum(m) * sum(m)) AS surge
FROM baselines
GROUP BY area, day, n
