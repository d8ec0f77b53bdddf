-- Every row of the extracts and every distinct feed message, with what its raw columns mean.
SELECT
    *,
    CASE WHEN regexp_full_match(date_occ, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M')
         THEN try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') END AS occurred_at,
    CASE WHEN regexp_full_match(date_rptd, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M')
         THEN try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') END AS reported_at,
    occurred_at::DATE AS day,
    year(occurred_at)::INT AS year,
    CASE WHEN regexp_full_match(time_occ, '([01]\d|2[0-3])[0-5]\d')
         THEN TRY_CAST(time_occ[1:2] AS INT) * 60 + TRY_CAST(time_occ[3:4] AS INT) END AS minute,
    CASE WHEN regexp_full_match(vict_age, ' *[+-]?\d+ *') THEN TRY_CAST(vict_age AS INT) END AS age,
    CASE WHEN age < 18 THEN 'Children' WHEN age <= 24 THEN 'Young Adult' WHEN age <= 64 THEN 'Adult'
         WHEN age > 64 THEN 'Elderly' ELSE 'Unknown' END AS age_group,
    CASE WHEN regexp_full_match(lon, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         AND isfinite(TRY_CAST(lon AS DOUBLE)) THEN TRY_CAST(lon AS DOUBLE) END AS x,
    CASE WHEN regexp_full_match(lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         AND isfinite(TRY_CAST(lat AS DOUBLE)) THEN TRY_CAST(lat AS DOUBLE) END AS y,
    coalesce(x <> 0 AND y <> 0 AND abs(x) <= 180 AND abs(y) <= 90, false) AS located,
    coalesce(status_desc NOT IN ('Invest Cont', 'UNK'), false) AS closed,
    coalesce(contains(crm_cd_desc, 'AGGRAVATED ASSAULT'), false) AS assault,
    upper(trim(area_name, ' ')) AS area,
    upper(area_name) AS division
FROM (
    SELECT *, 'a' AS source FROM incidents_a
    UNION ALL BY NAME SELECT *, 'b' AS source FROM incidents_b
    UNION ALL BY NAME SELECT DISTINCT *, 'feed' AS source FROM incident_feed
)
