SELECT *
FROM (SELECT area_name, count(*) AS n_a FROM incidents_a GROUP BY ALL)
JOIN (SELECT area_name, count(*) AS n_b FROM incidents_b GROUP BY ALL) USING (area_name)
