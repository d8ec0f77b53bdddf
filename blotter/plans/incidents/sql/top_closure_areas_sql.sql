-- Going through text applies the half-up rule to the rate's shortest decimal form.
-- uses: cases
SELECT
    year,
    area_name,
    if(
        year IS NULL OR area_name IS NULL,
        0,
        round((count(*) FILTER (closed) / count(*) * 100)::VARCHAR::DECIMAL(38, 18), 2)
    )::DOUBLE AS closed_pct,
    row_number() OVER (PARTITION BY year ORDER BY closed_pct DESC, area_name NULLS LAST)::INT
        AS rank
FROM cases
GROUP BY year, area_name
QUALIFY rank <= 3
