-- uses: delivered, spot_communities
SELECT dr_no, x AS lon, y AS lat, comm
FROM delivered JOIN spot_communities USING (x, y)
WHERE source = 'a'
