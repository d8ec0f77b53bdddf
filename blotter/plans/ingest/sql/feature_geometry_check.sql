-- uses: delivered_features, geojson_feature_load
WITH rings AS (
    SELECT file_id, feature_no, unnest(flatten(polygons)) AS ring FROM geojson_feature_load
),
edges AS (
    SELECT *, ring[i] AS p, ring[i + 1] AS q
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM rings)
),
crossed AS (
    SELECT DISTINCT file_id, feature_no, true AS crosses
    FROM edges a JOIN edges b USING (file_id, feature_no, ring)
    WHERE sign((a.q[1] - a.p[1]) * (b.p[2] - a.p[2]) - (a.q[2] - a.p[2]) * (b.p[1] - a.p[1]))
        * sign((a.q[1] - a.p[1]) * (b.q[2] - a.p[2]) - (a.q[2] - a.p[2]) * (b.q[1] - a.p[1])) < 0
        AND sign((b.q[1] - b.p[1]) * (a.p[2] - b.p[2]) - (b.q[2] - b.p[2]) * (a.p[1] - b.p[1]))
        * sign((b.q[1] - b.p[1]) * (a.q[2] - b.p[2]) - (b.q[2] - b.p[2]) * (a.q[1] - b.p[1])) < 0
)
SELECT
    file_id,
    feature_no,
    CASE WHEN bool_or((feature ->> 'geometry') IS NULL) THEN 'missing'
         WHEN count(ring) = 0 THEN 'not_polygon'
         WHEN bool_or(len(ring) < 4) THEN 'short_ring'
         WHEN bool_or(ring[1] <> ring[-1]) THEN 'open_ring'
         WHEN max(len(list_filter(ring, lambda v: abs(v[1]) > 180 OR abs(v[2]) > 90))) > 0
             THEN 'out_of_range'
         WHEN bool_or(crosses) THEN 'self_crossing'
         ELSE 'ok' END AS verdict
FROM delivered_features
LEFT JOIN rings USING (file_id, feature_no)
LEFT JOIN crossed USING (file_id, feature_no)
GROUP BY ALL
