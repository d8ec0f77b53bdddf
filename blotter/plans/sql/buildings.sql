-- The station rows with numeric coordinates.
SELECT division, TRY_CAST(x AS DOUBLE) AS sx, TRY_CAST(y AS DOUBLE) AS sy
FROM police_stations
WHERE isfinite(sx) AND isfinite(sy)
