-- The distance from every spot to the nearest building of each division.
-- uses: spot_buildings
SELECT x, y, division, min(km) AS km FROM spot_buildings GROUP BY ALL
