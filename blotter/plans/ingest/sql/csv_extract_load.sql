-- uses: judged_lines
SELECT
    line_id, outcome, v[1] AS dr_no, v[2] AS date_rptd, v[3] AS date_occ, v[4] AS time_occ,
    v[5] AS area_cd, v[6] AS area_name, v[7] AS rpt_dist_no, v[8] AS crm_class, v[9] AS crm_cd,
    v[10] AS crm_cd_desc, v[11] AS mocodes, v[12] AS vict_age, v[13] AS vict_sex,
    v[14] AS vict_descent, v[15] AS premis_desc, v[16] AS weapon_desc, v[17] AS status_desc,
    v[18] AS address, v[19] AS lat, v[20] AS lon
FROM (
    SELECT *, list_transform(
        if(outcome = 'malformed', NULL, fields),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    ) AS v
    FROM judged_lines
    WHERE outcome <> 'skipped'
)
