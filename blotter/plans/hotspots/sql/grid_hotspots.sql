-- uses: cases
WITH cells AS (
    SELECT floor(x * 256)::INT AS cell_x, floor(y * 256)::INT AS cell_y, count(*) AS n
    FROM cases WHERE located GROUP BY ALL
)
SELECT
    own.*,
    sum(near.n)::BIGINT AS local_n,
    (local_n - mean * count(*))
        / nullif(deviation * sqrt(count(*) * (n_cells - count(*)) / nullif(n_cells - 1, 0)), 0) AS z
FROM cells own
JOIN cells near ON abs(near.cell_x - own.cell_x) <= 1 AND abs(near.cell_y - own.cell_y) <= 1
CROSS JOIN (SELECT count(*) AS n_cells, avg(n) AS mean, stddev_pop(n) AS deviation FROM cells)
GROUP BY own.cell_x, own.cell_y, own.n, n_cells, mean, deviation
