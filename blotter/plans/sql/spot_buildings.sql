-- The distance from every spot to every building of a division.
-- uses: spots, buildings
SELECT x, y, division, 2 * 6371.008 * asin(sqrt(
    sin(radians(sy - y) / 2) ** 2
    + cos(radians(y)) * cos(radians(sy)) * sin(radians(sx - x) / 2) ** 2
)) AS km
FROM spots, buildings
WHERE division IS NOT NULL
