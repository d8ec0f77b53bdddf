-- uses: cases, spot_communities
SELECT
    comm,
    row_number() OVER (PARTITION BY comm ORDER BY n DESC, crm_cd_desc)::INT AS rank,
    crm_cd_desc,
    n,
    n / sum(n) OVER (PARTITION BY comm) AS share,
    share / (sum(n) OVER (PARTITION BY crm_cd_desc) / sum(n) OVER ()) AS location_quotient
FROM (
    SELECT comm, crm_cd_desc, count(*) AS n
    FROM cases JOIN spot_communities USING (x, y)
    WHERE crm_cd_desc IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 3
