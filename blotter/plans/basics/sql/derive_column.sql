-- uses: delivered
SELECT
    dr_no, date_rptd, date_occ, time_occ, area_cd, area_name, rpt_dist_no, crm_class, crm_cd,
    crm_cd_desc, mocodes, age AS vict_age, vict_sex, vict_descent, premis_desc, weapon_desc,
    status_desc, address, lat, lon, year
FROM delivered
WHERE source = 'a'
