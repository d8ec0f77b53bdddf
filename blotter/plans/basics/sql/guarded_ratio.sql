-- uses: block_income_join
SELECT
    block_id,
    CASE WHEN pop_2010 > 0 THEN housing10 * median_income / pop_2010 END AS income_per_capita
FROM block_income_join
