-- uses: delivered
WITH marked AS (
    SELECT
        x, y, day, dr_no,
        coalesce(day - lag(day) OVER (PARTITION BY x, y ORDER BY day) > 7, true)::INT AS begins
    FROM delivered
    WHERE source = 'b' AND located AND day IS NOT NULL
)
SELECT
    x AS lon, y AS lat, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT dr_no) AS n_records
FROM (SELECT *, sum(begins) OVER (PARTITION BY x, y ORDER BY day) AS episode FROM marked)
GROUP BY x, y, episode
HAVING n_records >= 2
