-- uses: delivered, cases
SELECT
    year,
    count(*) FILTER (stage = 'before') AS n_before,
    count(*) FILTER (stage = 'offered') AS n_offered,
    count(*) FILTER (stage = 'after') - n_before AS n_added,
    count(*) FILTER (stage = 'after') AS n_after
FROM (
    SELECT year, 'before' AS stage FROM (SELECT DISTINCT * FROM delivered WHERE source = 'a')
    UNION ALL SELECT year, 'offered' FROM delivered WHERE source = 'b'
    UNION ALL SELECT year, 'after' FROM cases
)
GROUP BY year
