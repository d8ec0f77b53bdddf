-- uses: incomes
SELECT zcta10, n_blocks, median_income
FROM (SELECT zcta10, count(*) AS n_blocks FROM census_blocks GROUP BY ALL)
JOIN incomes USING (zcta10)
