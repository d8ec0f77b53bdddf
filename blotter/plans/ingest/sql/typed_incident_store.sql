-- uses: cases
SELECT
    dr_no, year, reported_at AS date_rptd, occurred_at AS date_occ, area_name, crm_cd_desc,
    age AS vict_age, status_desc, y AS lat, x AS lon
FROM cases
