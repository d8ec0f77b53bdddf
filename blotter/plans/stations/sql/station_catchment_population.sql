-- uses: block_centres, buildings
SELECT
    division,
    count(*) AS n_blocks,
    coalesce(sum(pop_2010), 0)::BIGINT AS population,
    CASE WHEN population > 0 THEN sum(km * pop_2010) / population END AS avg_resident_km
FROM (
    SELECT *, 2 * 6371.008 * asin(sqrt(
        sin(radians(sy - y) / 2) ** 2
        + cos(radians(y)) * cos(radians(sy)) * sin(radians(sx - x) / 2) ** 2
    )) AS km
    FROM block_centres, buildings
    WHERE division IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY km, division) = 1
)
GROUP BY division
