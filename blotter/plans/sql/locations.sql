-- The usable positions with their numbers of cases.
-- uses: cases
SELECT x, y, count(*) AS n FROM cases WHERE located GROUP BY ALL
