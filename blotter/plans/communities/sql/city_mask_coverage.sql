-- uses: cases, spot_regions
SELECT
    area_name,
    count(*) FILTER (located AND kind IS NOT NULL) AS n_inside,
    count(*) FILTER (located AND kind IS NULL) AS n_outside,
    count(*) FILTER (NOT located) AS n_unlocated
FROM cases LEFT JOIN (SELECT * FROM spot_regions WHERE kind = 'city') USING (x, y)
GROUP BY area_name
