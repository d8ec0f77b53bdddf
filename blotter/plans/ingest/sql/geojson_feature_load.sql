-- uses: delivered_features
SELECT
    file_id,
    feature_no,
    TRY_CAST(regexp_extract((feature -> 'id')::VARCHAR, '^-?\d+$') AS BIGINT) AS block_id,
    feature ->> '$.properties.COMM' AS comm,
    feature ->> '$.properties.CITY' AS city,
    feature ->> '$.properties.ZCTA10' AS zcta10,
    feature ->> '$.properties.NOTE' AS note,
    TRY_CAST(regexp_extract((feature -> '$.properties.POP_2010')::VARCHAR, '^-?\d+$') AS BIGINT)
        AS pop_2010,
    TRY_CAST(regexp_extract((feature -> '$.properties.HOUSING10')::VARCHAR, '^-?\d+$') AS BIGINT)
        AS housing10,
    geometry_type,
    -- A cast at the wrong depth leaves nulls inside the lists.
    if(contains(nested::VARCHAR, 'NULL'), NULL, nested) AS polygons
FROM (
    SELECT
        *,
        feature ->> '$.geometry.type' AS geometry_type,
        (feature -> '$.geometry.coordinates')::VARCHAR AS coordinates,
        TRY_CAST(
            CASE WHEN regexp_matches(coordinates, '["a-df-z]') THEN NULL
                 WHEN geometry_type = 'Polygon' THEN '[' || coordinates || ']'
                 WHEN geometry_type = 'MultiPolygon' THEN coordinates END::JSON AS DOUBLE[][][][]
        ) AS nested
    FROM delivered_features
)
