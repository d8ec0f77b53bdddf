-- uses: cases
SELECT age_group, count(*) AS n FROM cases WHERE assault GROUP BY ALL
