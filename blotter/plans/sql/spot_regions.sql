-- Each spot with the regions whose interior holds it, by casting a ray across whole boundaries.
-- uses: spots, region_edges
SELECT x, y, kind, block_id, comm
FROM (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM spots JOIN region_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
)
GROUP BY ALL
HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1
    AND NOT bool_or(side = 0 AND x BETWEEN x1 AND x2)
