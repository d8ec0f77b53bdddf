-- uses: cases, spot_regions
SELECT
    block_id,
    count(dr_no) AS n_cases,
    count(*) FILTER (assault) AS n_assaults,
    CASE WHEN pop_2010 > 0 THEN n_cases * 1000 / pop_2010 END AS cases_per_1000
FROM census_blocks
LEFT JOIN (SELECT * FROM cases JOIN spot_regions USING (x, y) WHERE located) USING (block_id)
GROUP BY block_id, pop_2010
