-- uses: delivered
SELECT area_name, status_desc, count(*) AS n FROM delivered GROUP BY ALL
