-- uses: messages
SELECT
    year,
    row_number() OVER (PARTITION BY year ORDER BY closed_pct DESC, area_name)::INT AS rank,
    area_name,
    n_cases,
    closed_pct
FROM (
    SELECT
        year, area_name, count(*) AS n_cases, count(*) FILTER (closed) / n_cases * 100 AS closed_pct
    FROM (
        SELECT * FROM messages
        QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, feed_id DESC) = 1
    )
    WHERE op <> 'delete' AND year IS NOT NULL AND area_name IS NOT NULL
    GROUP BY year, area_name
)
QUALIFY rank <= 3
