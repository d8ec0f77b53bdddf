SELECT * EXCLUDE (geom) FROM census_blocks WHERE city = 'Los Angeles'
