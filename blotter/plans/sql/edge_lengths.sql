-- The great-circle length of every distinct edge.
-- uses: block_edges
SELECT DISTINCT x1, y1, x2, y2, 2 * 6371.008 * asin(sqrt(
    sin(radians(y2 - y1) / 2) ** 2
    + cos(radians(y1)) * cos(radians(y2)) * sin(radians(x2 - x1) / 2) ** 2
)) AS km
FROM block_edges
