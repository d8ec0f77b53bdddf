-- uses: delivered
SELECT source, rule, n_rows, n_failed
FROM (
    SELECT
        source,
        count(dr_no) AS n_rows,
        count(dr_no) FILTER (occurred_at IS NULL) AS bad_date_occ,
        count(dr_no) FILTER (reported_at IS NULL) AS bad_date_rptd,
        count(dr_no) FILTER (reported_at::DATE < day) AS reported_early,
        count(dr_no) FILTER (age IS NULL OR age < 0 OR age > 120) AS bad_age,
        count(dr_no) FILTER (area_name IS NULL) AS no_area,
        count(dr_no) FILTER (status_desc IS NULL) AS no_status,
        count(dr_no) FILTER (NOT located) AS not_located
    FROM (VALUES ('a'), ('b')) sources (source) LEFT JOIN delivered USING (source)
    GROUP BY source
) UNPIVOT (n_failed FOR rule IN (COLUMNS(* EXCLUDE (source, n_rows))))
