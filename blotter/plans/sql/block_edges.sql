-- Every edge of every block, starting at its lesser end.
-- uses: block_steps
SELECT block_id, comm, city, geom, low[1] AS x1, low[2] AS y1, high[1] AS x2, high[2] AS y2
FROM (
    SELECT *, least([xa, ya], [xb, yb]) AS low, greatest([xa, ya], [xb, yb]) AS high
    FROM block_steps
)
