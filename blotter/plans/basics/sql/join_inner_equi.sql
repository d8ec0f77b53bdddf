SELECT block_id, zcta10, zip_code, estimated_median_income
FROM census_blocks JOIN zip_income ON zcta10 = zip_code
