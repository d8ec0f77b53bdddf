-- uses: cases
WITH listed AS MATERIALIZED (
    SELECT DISTINCT *
    FROM (
        SELECT case_no, unnest(string_split(mocodes, ' ')) AS code
        FROM (SELECT row_number() OVER () AS case_no, mocodes FROM cases)
    )
    WHERE code <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS n FROM listed)
SELECT
    a.code AS code_1,
    b.code AS code_2,
    count(*) AS n_both,
    a.n AS n_1,
    b.n AS n_2,
    n_both * (SELECT count(DISTINCT case_no) FROM listed) / (n_1 * n_2) AS lift
FROM counted a JOIN counted b USING (case_no)
WHERE a.code < b.code
GROUP BY code_1, code_2, n_1, n_2
HAVING n_both >= 5
