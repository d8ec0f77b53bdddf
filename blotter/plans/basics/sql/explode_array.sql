-- uses: block_rings
SELECT
    block_id,
    (polygon_no - 1)::INT AS polygon_index,
    (ring_no - 1)::INT AS ring_index,
    len(ring)::INT AS n_vertices
FROM block_rings
