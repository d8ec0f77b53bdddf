-- The centre of each block's area.
-- uses: block_steps
SELECT
    block_id,
    pop_2010,
    sum(area * (x0 + xa + xb)) / sum(3 * area) AS x,
    sum(area * (y0 + ya + yb)) / sum(3 * area) AS y
FROM block_steps
GROUP BY ALL
