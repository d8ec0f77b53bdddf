-- uses: block_edges, edge_lengths
WITH owned AS (SELECT DISTINCT comm, x1, y1, x2, y2 FROM block_edges)
SELECT a.comm AS comm_1, b.comm AS comm_2, count(*) AS n_edges, sum(km) AS border_km
FROM owned a JOIN owned b USING (x1, y1, x2, y2) JOIN edge_lengths USING (x1, y1, x2, y2)
WHERE a.comm < b.comm
GROUP BY ALL
