-- uses: delivered
SELECT area_name, avg(age) AS avg_age, count(*) AS n FROM delivered GROUP BY ALL
