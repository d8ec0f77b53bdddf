-- Every pair of numeric coordinates that occurs.
-- uses: records
SELECT DISTINCT x, y FROM records WHERE x IS NOT NULL AND y IS NOT NULL
