-- uses: cases, spot_communities
SELECT
    area,
    comm,
    count(*) AS n,
    n / sum(n) OVER (PARTITION BY area) AS share_of_area,
    n / sum(n) OVER (PARTITION BY comm) AS share_of_comm
FROM cases JOIN spot_communities USING (x, y)
WHERE area IS NOT NULL
GROUP BY area, comm
