SELECT block_id, comm, pop_2010 FROM census_blocks ORDER BY pop_2010 DESC NULLS LAST, block_id
