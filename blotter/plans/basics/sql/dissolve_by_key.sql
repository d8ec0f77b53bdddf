-- uses: block_edges
SELECT city, x1, y1, x2, y2 FROM block_edges GROUP BY ALL HAVING count(DISTINCT geom) = 1
