-- Each block with every other block that shares an edge with it.
-- uses: block_edges
SELECT DISTINCT a.block_id, b.block_id AS neighbour, a.comm = b.comm AS same_comm
FROM block_edges a JOIN block_edges b USING (x1, y1, x2, y2)
WHERE a.block_id <> b.block_id
