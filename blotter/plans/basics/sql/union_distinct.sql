SELECT * FROM incidents_a UNION SELECT * FROM incidents_b
