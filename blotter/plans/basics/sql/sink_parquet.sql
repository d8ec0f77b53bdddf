SELECT * FROM incidents_b
