-- Each event with the events of other records of its offence within 200 m and 14 days.
-- uses: offence_events
SELECT a.*, b.dr_no AS other_dr_no, b.day AS other_day
FROM offence_events a JOIN offence_events b USING (crm_cd_desc)
WHERE a.dr_no <> b.dr_no AND abs(a.day - b.day) <= 14 AND 2 * 6371008 * asin(sqrt(
    sin(radians(b.y - a.y) / 2) ** 2
    + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ** 2
)) <= 200
