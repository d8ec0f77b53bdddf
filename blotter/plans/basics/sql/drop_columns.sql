SELECT * EXCLUDE (address, lat, lon) FROM incidents_a
