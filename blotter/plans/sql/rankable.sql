-- The communities with an income per person and a region in the city.
-- uses: community_income
SELECT *
FROM community_income
WHERE income_per_capita IS NOT NULL
    AND comm IN (SELECT comm FROM census_blocks WHERE city = 'Los Angeles' AND geom IS NOT NULL)
