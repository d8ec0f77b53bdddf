-- uses: delivered, spot_buildings
SELECT area_name, avg(km) AS avg_distance_km, count(*) AS n
FROM delivered JOIN spot_buildings USING (x, y, division)
WHERE source = 'a' AND lon <> '0' AND lat <> '0'
GROUP BY area_name
