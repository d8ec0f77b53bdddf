-- uses: cases
WITH counts AS (
    SELECT area, date_trunc('month', day)::DATE AS month_start, count(*) AS n
    FROM cases WHERE area IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),
span AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM counts
),
months AS (
    SELECT area, month_start, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT area, span.month_start FROM counts, span)
    LEFT JOIN counts USING (area, month_start)
)
SELECT
    now.*,
    (
        SELECT if(count(*) = 12, sum(n), NULL)::BIGINT FROM months past
        WHERE past.area = now.area
            AND date_diff('month', past.month_start, now.month_start) BETWEEN 0 AND 11
    ) AS trailing_12,
    (now.n - ago.n) / nullif(ago.n, 0) * 100 AS yoy_pct
FROM months now
LEFT JOIN months ago ON ago.area = now.area AND ago.month_start = now.month_start - INTERVAL 1 YEAR
