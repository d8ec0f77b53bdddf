SELECT block_id, coalesce(pop_2010, 0) AS pop_2010, coalesce(housing10, 0) AS housing10
FROM census_blocks
