WITH tagged AS (
    SELECT dr_no, 'a' AS source, to_json(a) AS whole FROM incidents_a a
    UNION ALL SELECT dr_no, 'b', to_json(b) FROM incidents_b b
),
repeated AS (SELECT * FROM tagged QUALIFY count(*) OVER (PARTITION BY dr_no) > 1),
differing AS (
    SELECT dr_no, name, place
    FROM (
        SELECT
            *, unnest(json_keys(whole)) AS name, generate_subscripts(json_keys(whole), 1) AS place
        FROM repeated
    )
    GROUP BY ALL
    HAVING count(DISTINCT [whole ->> name]) > 1
)
SELECT
    dr_no,
    count(*) FILTER (source = 'a') AS n_a,
    count(*) FILTER (source = 'b') AS n_b,
    count(DISTINCT whole) AS n_versions,
    (
        SELECT coalesce(string_agg(name, ',' ORDER BY place), '')
        FROM differing WHERE differing.dr_no = repeated.dr_no
    ) AS differing_columns
FROM repeated
GROUP BY dr_no
