-- uses: delivered, spot_buildings
SELECT dr_no, division, km * 1000 AS metres
FROM delivered JOIN spot_buildings USING (x, y, division)
WHERE source = 'a'
