-- The distinct whole rows of both extracts.
-- uses: delivered
SELECT DISTINCT * EXCLUDE (source) FROM delivered
