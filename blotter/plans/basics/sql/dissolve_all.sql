-- uses: region_edges
SELECT x1, y1, x2, y2 FROM region_edges WHERE kind = 'city'
