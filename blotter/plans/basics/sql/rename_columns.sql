SELECT
    block_id, comm AS community, city, zcta10 AS zip_code, pop_2010 AS population,
    housing10 AS housing_units
FROM census_blocks
