-- Every row of both extracts.
-- uses: records
SELECT * FROM records WHERE source <> 'feed'
