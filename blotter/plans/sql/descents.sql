-- The smallest label of each descent code.
SELECT vict_descent, min(vict_descent_full) AS descent FROM descent_codes GROUP BY ALL
