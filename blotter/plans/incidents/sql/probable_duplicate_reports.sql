-- uses: delivered
SELECT a.dr_no AS dr_no_1, b.dr_no AS dr_no_2, min(abs(a.minute - b.minute)) AS minutes_apart
FROM delivered a JOIN delivered b USING (x, y, day)
WHERE a.located AND a.dr_no < b.dr_no AND abs(a.minute - b.minute) <= 30
    AND a.crm_cd_desc IS NOT DISTINCT FROM b.crm_cd_desc
    AND a.vict_age IS NOT DISTINCT FROM b.vict_age
    AND a.vict_sex IS NOT DISTINCT FROM b.vict_sex
    AND a.vict_descent IS NOT DISTINCT FROM b.vict_descent
GROUP BY ALL
