-- uses: delivered
SELECT year, area_name, count(*) AS n FROM delivered GROUP BY ALL
