SELECT * FROM incidents_a
