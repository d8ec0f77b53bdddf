-- The boundaries of each block, each community in the city, and the city.
-- uses: block_edges
SELECT 'block' AS kind, block_id, x1, y1, x2, y2 FROM block_edges
UNION ALL BY NAME
SELECT 'community' AS kind, comm, x1, y1, x2, y2
FROM block_edges WHERE city = 'Los Angeles' GROUP BY ALL HAVING count(DISTINCT geom) = 1
UNION ALL BY NAME
SELECT 'city' AS kind, x1, y1, x2, y2
FROM block_edges WHERE city = 'Los Angeles' GROUP BY ALL HAVING count(DISTINCT geom) = 1
