-- uses: block_income_join
SELECT
    comm,
    sum(pop_2010)::BIGINT AS population,
    sum(housing10)::BIGINT AS housing_units,
    avg(median_income) AS avg_income,
    CASE WHEN population > 0 THEN housing_units * avg_income / population END AS income_per_capita
FROM block_income_join
GROUP BY comm
