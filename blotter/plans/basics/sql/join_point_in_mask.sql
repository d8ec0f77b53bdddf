-- uses: delivered, spot_regions
SELECT dr_no, x AS lon, y AS lat
FROM delivered JOIN spot_regions USING (x, y)
WHERE source = 'a' AND kind = 'city'
