SELECT
    side,
    row_number() OVER (PARTITION BY side ORDER BY direction * population, comm NULLS LAST)::INT
        AS rank,
    comm,
    population
FROM (SELECT comm, sum(pop_2010)::BIGINT AS population FROM census_blocks GROUP BY comm),
    (VALUES ('top', -1), ('bottom', 1)) sides (side, direction)
WHERE population IS NOT NULL
QUALIFY rank <= 3
