-- uses: cases, descents, spot_communities, spot_divisions
SELECT
    dr_no, age_group, descent, if(located, comm, NULL) AS comm, if(located, km, NULL) AS station_km
FROM cases
LEFT JOIN descents USING (vict_descent)
LEFT JOIN (SELECT x, y, min(comm) AS comm FROM spot_communities GROUP BY ALL) USING (x, y)
LEFT JOIN spot_divisions USING (x, y, division)
