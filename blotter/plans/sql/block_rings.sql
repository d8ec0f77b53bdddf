-- Every ring of every block. Ring 1 is a polygon's outer one.
SELECT * EXCLUDE (polygon), unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no
FROM (
    SELECT * EXCLUDE (shape), unnest(shape) AS polygon, generate_subscripts(shape, 1) AS polygon_no
    FROM (
        SELECT
            *,
            CASE WHEN (geom ->> 'type') = 'Polygon' THEN '[' || (geom ->> 'coordinates') || ']'
                 ELSE geom ->> 'coordinates' END::JSON::DOUBLE[][][][] AS shape
        FROM census_blocks
    )
)
