-- uses: delivered
SELECT replace(age_group, 'Adult', 'Adults') AS age_group, count(*) AS n
FROM delivered WHERE assault GROUP BY ALL
