SELECT
    comm,
    block_id,
    pop_2010,
    row_number() OVER (PARTITION BY comm ORDER BY pop_2010 DESC NULLS LAST, block_id)::INT AS rank
FROM census_blocks
QUALIFY rank <= 3
