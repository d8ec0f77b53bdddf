-- uses: delivered
SELECT count(*) AS n FROM delivered
