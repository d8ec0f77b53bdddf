-- uses: locations, spot_divisions, buildings
SELECT
    division,
    coalesce(sum(n), 0)::BIGINT AS n,
    sum(km * n) / sum(n) AS avg_distance_km,
    max(km) AS max_distance_km
FROM (SELECT DISTINCT division FROM buildings WHERE division IS NOT NULL)
LEFT JOIN (
    SELECT * FROM locations JOIN spot_divisions USING (x, y)
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY km, division) = 1
) USING (division)
GROUP BY division
