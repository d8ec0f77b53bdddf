-- Each step from a ring's vertex to the next different one. `turn` is +1 if the block lies on its
-- left, and `area` is the step's triangle with the ring's first vertex, adding up to the block's.
-- uses: block_rings
SELECT
    *,
    sign(sum(swept) OVER (PARTITION BY block_id, polygon_no, ring_no))
        * if(ring_no = 1, 1, -1) AS turn,
    swept * turn AS area
FROM (
    SELECT
        * EXCLUDE (ring),
        ring[1][1] AS x0, ring[1][2] AS y0,
        ring[i][1] AS xa, ring[i][2] AS ya,
        ring[i + 1][1] AS xb, ring[i + 1][2] AS yb,
        ((xa - x0) * (yb - y0) - (xb - x0) * (ya - y0)) / 2 AS swept
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM block_rings)
    WHERE ring[i] <> ring[i + 1]
)
