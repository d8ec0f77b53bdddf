-- uses: cases, spot_communities, rankable, descents
SELECT
    quintile,
    descent,
    count(*) AS n_victims,
    n_victims / sum(n_victims) OVER (PARTITION BY quintile) AS share
FROM (
    SELECT
        comm,
        row_number() OVER (ORDER BY income_per_capita, comm) - 1 AS n_poorer,
        (5 * n_poorer // (SELECT count(*) FROM rankable) + 1)::INT AS quintile
    FROM rankable
)
JOIN spot_communities USING (comm)
JOIN cases USING (x, y)
LEFT JOIN descents USING (vict_descent)
WHERE vict_descent IS NOT NULL
GROUP BY quintile, descent
