WITH incidents AS (SELECT * FROM incidents_a UNION ALL SELECT * FROM incidents_b),
wanted AS (
    SELECT lookup, lookup_key, count(*) AS n_rows
    FROM (
        SELECT 'station' AS lookup, upper(area_name) AS lookup_key FROM incidents
        UNION ALL SELECT 'descent', vict_descent FROM incidents
        UNION ALL SELECT 'income', zcta10 FROM census_blocks
    )
    GROUP BY ALL
),
listed AS (
    SELECT 'station' AS lookup, division AS lookup_key FROM police_stations
    UNION ALL SELECT 'descent', vict_descent FROM descent_codes
    UNION ALL SELECT 'income', zip_code FROM zip_income
)
SELECT wanted.*, count(listed.lookup) AS n_matches
FROM wanted LEFT JOIN listed USING (lookup, lookup_key)
GROUP BY ALL
HAVING n_matches <> 1
