SELECT dr_no, area_name, division, x, y
FROM incidents_a LEFT JOIN police_stations ON upper(area_name) = division
