-- uses: delivered, spot_regions
SELECT comm, count(*) AS n_cases
FROM delivered JOIN spot_regions USING (x, y)
WHERE kind = 'community' AND source = 'a' AND contains(date_occ, '2010')
GROUP BY comm
