-- uses: geojson_feature_load
SELECT file_id, feature_no, comm, city, zcta10 FROM geojson_feature_load
