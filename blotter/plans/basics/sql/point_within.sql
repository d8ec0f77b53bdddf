-- uses: block_centres, block_edges
SELECT
    block_id,
    x AS lon,
    y AS lat,
    count(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1 AND NOT bool_or(
        side = 0 AND x BETWEEN x1 AND x2 AND y BETWEEN least(y1, y2) AND greatest(y1, y2)
    ) AS inside
FROM (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM block_centres JOIN block_edges USING (block_id)
)
GROUP BY block_id, x, y
