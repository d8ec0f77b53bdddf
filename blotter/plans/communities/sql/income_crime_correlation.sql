-- uses: cases, community_yearly_rates, rankable
WITH ranked AS (
    SELECT
        comm,
        year,
        income_per_capita AS income,
        n_cases / rankable.population AS rate,
        rank() OVER (PARTITION BY year ORDER BY income)
            + count(*) OVER (PARTITION BY year, income) / 2 AS income_rank,
        rank() OVER (PARTITION BY year ORDER BY rate)
            + count(*) OVER (PARTITION BY year, rate) / 2 AS rate_rank
    FROM community_yearly_rates JOIN rankable USING (comm)
)
SELECT
    year,
    count(comm) AS n_communities,
    nullif(corr(income, rate), 'NaN'::DOUBLE) AS pearson,
    nullif(corr(income_rank, rate_rank), 'NaN'::DOUBLE) AS spearman
FROM (SELECT DISTINCT year FROM cases WHERE year + x + y IS NOT NULL) LEFT JOIN ranked USING (year)
GROUP BY year
