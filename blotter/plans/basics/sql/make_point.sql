-- uses: delivered
SELECT dr_no, if(y IS NULL, NULL, x) AS x, if(x IS NULL, NULL, y) AS y
FROM delivered
WHERE source = 'a'
