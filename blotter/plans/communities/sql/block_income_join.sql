-- uses: incomes
SELECT block_id, comm, zcta10, pop_2010, housing10, median_income
FROM census_blocks JOIN incomes USING (zcta10)
