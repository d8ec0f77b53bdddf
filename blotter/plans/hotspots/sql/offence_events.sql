-- The distinct combinations of record, offence, day and usable position.
-- uses: delivered
SELECT DISTINCT dr_no, crm_cd_desc, year, day, x, y
FROM delivered
WHERE located AND crm_cd_desc IS NOT NULL AND day IS NOT NULL
