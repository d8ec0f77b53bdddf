SELECT * FROM incidents_a UNION ALL SELECT * FROM incidents_b
