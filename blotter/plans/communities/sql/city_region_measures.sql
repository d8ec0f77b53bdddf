-- uses: block_steps, region_edges, edge_lengths
SELECT
    (
        SELECT coalesce(sum(area), 0)
        FROM (
            SELECT DISTINCT geom, polygon_no, ring_no, i, area
            FROM block_steps WHERE city = 'Los Angeles'
        )
    ) AS area_sq_deg,
    count(*) AS n_boundary_edges,
    coalesce(sum(km), 0) AS perimeter_km,
    min(least(x1, x2)) AS min_x,
    min(least(y1, y2)) AS min_y,
    max(greatest(x1, x2)) AS max_x,
    max(greatest(y1, y2)) AS max_y
FROM region_edges JOIN edge_lengths USING (x1, y1, x2, y2)
WHERE kind = 'city'
