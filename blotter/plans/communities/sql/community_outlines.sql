-- uses: region_edges
SELECT comm, x1, y1, x2, y2 FROM region_edges WHERE kind = 'community'
