-- uses: delivered
SELECT crm_cd_desc, count(*) AS n FROM delivered GROUP BY ALL
