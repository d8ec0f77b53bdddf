-- uses: messages, spot_divisions
SELECT
    division,
    (changed_at::DATE - days_back::INT)::TIMESTAMP AS window_start,
    count(*) AS n,
    avg(km) AS avg_distance_km
FROM messages JOIN spot_divisions USING (x, y, division), range(7) week (days_back)
WHERE received_at <= changed_at + INTERVAL 72 HOURS AND op <> 'delete' AND located
GROUP BY ALL
