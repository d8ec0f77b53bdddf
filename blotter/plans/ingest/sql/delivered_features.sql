-- Every feature of a usable file.
SELECT
    file_id,
    delivered_at,
    unnest(features) AS feature,
    generate_subscripts(features, 1)::INT AS feature_no
FROM (
    SELECT *, json_extract(document, '$.features[*]') AS features
    FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM block_files)
    WHERE (document ->> 'type') = 'FeatureCollection'
        AND json_type(document, '$.features') = 'ARRAY'
)
