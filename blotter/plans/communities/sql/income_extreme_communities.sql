-- uses: rankable
SELECT
    side,
    row_number() OVER (PARTITION BY side ORDER BY direction * income_per_capita, comm)::INT AS rank,
    comm,
    income_per_capita
FROM rankable, (VALUES ('top', -1), ('bottom', 1)) sides (side, direction)
QUALIFY rank <= 3
