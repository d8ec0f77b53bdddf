SELECT DISTINCT * FROM incidents_a
