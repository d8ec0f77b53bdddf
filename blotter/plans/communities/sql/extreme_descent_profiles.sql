-- Victims by descent inside the merged richest and the merged poorest communities.
-- uses: delivered, spots, block_edges, income_extreme_communities
WITH boundary AS (
    SELECT side, x1, y1, x2, y2
    FROM block_edges JOIN income_extreme_communities USING (comm)
    WHERE city = 'Los Angeles'
    GROUP BY ALL
    HAVING count(DISTINCT geom) = 1
),
inside AS (
    SELECT side, x, y
    FROM (
        SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS leftness
        FROM spots JOIN boundary ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    )
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND (leftness > 0) = (y2 > y1)) % 2 = 1
        AND NOT bool_or(leftness = 0 AND x BETWEEN x1 AND x2)
)
SELECT side, vict_descent_full AS descent, count(*) AS n_victims
FROM delivered JOIN inside USING (x, y) LEFT JOIN descent_codes USING (vict_descent)
WHERE source = 'a' AND contains(date_occ, '2015') AND vict_descent IS NOT NULL
GROUP BY ALL
