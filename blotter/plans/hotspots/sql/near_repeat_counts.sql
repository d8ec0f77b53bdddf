-- uses: offence_events, near_events
SELECT
    crm_cd_desc, year, count(*) AS n_events, count(n) AS n_repeats,
    coalesce(sum(n), 0)::BIGINT AS n_pairs
FROM offence_events
LEFT JOIN (
    SELECT dr_no, crm_cd_desc, day, x, y, count(*) AS n
    FROM near_events WHERE other_day < day GROUP BY ALL
) USING (dr_no, crm_cd_desc, day, x, y)
GROUP BY ALL
