-- uses: cases, spot_divisions
SELECT
    own_division,
    nearest_division,
    sum(n)::BIGINT AS n,
    sum(own_km * n) / sum(n) AS avg_own_km,
    sum(nearest_km * n) / sum(n) AS avg_nearest_km
FROM (
    SELECT
        n,
        own.division AS own_division,
        own.km AS own_km,
        other.division AS nearest_division,
        other.km AS nearest_km
    FROM (SELECT x, y, division, count(*) AS n FROM cases WHERE located GROUP BY ALL)
    JOIN spot_divisions own USING (x, y, division)
    JOIN spot_divisions other USING (x, y)
    QUALIFY row_number() OVER (
        PARTITION BY x, y, own_division
        ORDER BY nearest_km, nearest_division <> own_division, nearest_division
    ) = 1
)
GROUP BY ALL
