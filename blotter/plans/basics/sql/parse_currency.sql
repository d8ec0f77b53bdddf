-- uses: incomes
SELECT block_id, estimated_median_income, median_income
FROM census_blocks JOIN incomes USING (zcta10)
