-- uses: block_income_join
SELECT
    zcta10,
    sum(pop_2010)::BIGINT AS population,
    sum(housing10)::BIGINT AS housing_units,
    avg(median_income) AS avg_income
FROM block_income_join
GROUP BY zcta10
