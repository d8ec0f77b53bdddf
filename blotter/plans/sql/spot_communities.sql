-- Each spot with the named communities that hold it.
-- uses: spot_regions
SELECT x, y, comm FROM spot_regions WHERE kind = 'community' AND comm IS NOT NULL
