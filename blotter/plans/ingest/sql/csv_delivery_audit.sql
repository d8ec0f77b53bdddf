-- uses: judged_lines
SELECT
    file_name,
    first(
        CASE WHEN outcome <> 'skipped' OR line_text = '' THEN 'missing'
             WHEN names = [
                 'dr_no', 'date_rptd', 'date_occ', 'time_occ', 'area_cd', 'area_name',
                 'rpt_dist_no', 'crm_class', 'crm_cd', 'crm_cd_desc', 'mocodes', 'vict_age',
                 'vict_sex', 'vict_descent', 'premis_desc', 'weapon_desc', 'status_desc',
                 'address', 'lat', 'lon'
             ] THEN 'ok'
             ELSE 'different' END
        ORDER BY line_no, line_id
    ) AS header_state,
    count(*) AS n_lines,
    count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'malformed') AS n_malformed,
    n_lines - n_skipped - n_malformed AS n_records,
    n_records - count(DISTINCT line_text) FILTER (outcome IN ('loaded', 'no_dr_no')) AS n_repeated
FROM judged_lines
GROUP BY file_name
