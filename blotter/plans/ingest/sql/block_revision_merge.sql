-- uses: geojson_feature_load
SELECT
    block_id,
    last(comm ORDER BY recency) FILTER (comm IS NOT NULL) AS comm,
    last(city ORDER BY recency) FILTER (city IS NOT NULL) AS city,
    last(zcta10 ORDER BY recency) FILTER (zcta10 IS NOT NULL) AS zcta10,
    last(pop_2010 ORDER BY recency) FILTER (pop_2010 IS NOT NULL) AS pop_2010,
    last(housing10 ORDER BY recency) FILTER (housing10 IS NOT NULL) AS housing10,
    count(file_id) AS n_revisions
FROM (
    SELECT *, 0 AS recency FROM census_blocks
    UNION ALL BY NAME
    SELECT f.*, row_number() OVER (ORDER BY delivered_at, file_id, feature_no) AS recency
    FROM geojson_feature_load f JOIN block_files USING (file_id)
    WHERE block_id IS NOT NULL
)
GROUP BY block_id
