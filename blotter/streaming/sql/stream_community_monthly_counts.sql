-- uses: delivered, spot_communities
SELECT comm, date_trunc('month', day)::DATE AS month_start, count(*) AS n_cases
FROM delivered JOIN spot_communities USING (x, y)
WHERE source = 'b' AND day IS NOT NULL
GROUP BY ALL
