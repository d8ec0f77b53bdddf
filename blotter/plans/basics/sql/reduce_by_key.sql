-- uses: classify_rows
SELECT age_group, count(*) AS n FROM classify_rows GROUP BY ALL
