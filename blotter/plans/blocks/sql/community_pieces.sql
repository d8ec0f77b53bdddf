-- uses: block_neighbours
WITH RECURSIVE reach (block_id, other) AS (
    SELECT block_id, block_id FROM census_blocks WHERE geom IS NOT NULL AND comm IS NOT NULL
    UNION
    SELECT reach.block_id, neighbour
    FROM reach JOIN block_neighbours step ON step.block_id = reach.other AND same_comm
)
SELECT
    own.block_id,
    own.comm,
    min(other) AS piece_id,
    count(*) AS piece_blocks,
    coalesce(sum(member.pop_2010), 0)::BIGINT AS piece_population
FROM reach
JOIN census_blocks own USING (block_id)
JOIN census_blocks member ON member.block_id = other
GROUP BY ALL
