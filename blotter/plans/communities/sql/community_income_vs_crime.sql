-- uses: community_income, community_case_counts
SELECT
    comm, population, income_per_capita, n_cases,
    n_cases / nullif(population, 0) AS cases_per_capita
FROM community_income JOIN community_case_counts USING (comm)
