-- uses: cases, descents
SELECT
    year,
    descent,
    count(*) FILTER (age < 18) AS children,
    count(*) FILTER (age BETWEEN 18 AND 24) AS young_adult,
    count(*) FILTER (age BETWEEN 25 AND 64) AS adult,
    count(*) FILTER (age > 64) AS elderly,
    count(*) FILTER (age IS NULL) AS unknown_age,
    count(*) AS n
FROM cases LEFT JOIN descents USING (vict_descent)
WHERE assault AND vict_descent IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
