-- uses: records
SELECT
    dr_no, date_rptd, date_occ, time_occ, area_cd, area_name, rpt_dist_no, crm_class, crm_cd,
    crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_desc, weapon_desc, status_desc,
    address, lat, lon, source
FROM records
QUALIFY op IS DISTINCT FROM 'delete' AND row_number() OVER (
    PARTITION BY dr_no
    ORDER BY source DESC, changed_at DESC, feed_id DESC, closed DESC, list_transform(
        [
            date_rptd, date_occ, time_occ, area_cd, area_name, rpt_dist_no, crm_class, crm_cd,
            crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_desc, weapon_desc,
            status_desc, address, lat, lon
        ],
        lambda raw: coalesce('+' || raw, '')
    ) DESC
) = 1
