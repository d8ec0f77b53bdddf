-- uses: cases, spot_communities
WITH communities AS (
    SELECT comm, coalesce(sum(pop_2010), 0)::BIGINT AS population
    FROM census_blocks
    WHERE city = 'Los Angeles' AND comm IS NOT NULL
    GROUP BY comm
    HAVING count(geom) > 0
),
rates AS (
    SELECT
        comm,
        year,
        coalesce(n, 0) AS n_cases,
        population,
        CASE WHEN population > 0 THEN n_cases * 1000 / population END AS cases_per_1000
    FROM communities
    CROSS JOIN (SELECT DISTINCT year FROM cases WHERE year + x + y IS NOT NULL)
    LEFT JOIN (
        SELECT comm, year, count(*) AS n FROM cases JOIN spot_communities USING (x, y) GROUP BY ALL
    ) USING (comm, year)
)
SELECT
    now.*,
    CASE WHEN now.population > 0 THEN
        rank() OVER (PARTITION BY now.year ORDER BY now.cases_per_1000 DESC NULLS LAST)::INT
    END AS rank,
    now.n_cases - ago.n_cases AS n_change
FROM rates now LEFT JOIN rates ago ON ago.comm = now.comm AND ago.year = now.year - 1
