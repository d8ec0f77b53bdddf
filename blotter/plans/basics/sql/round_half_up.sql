-- Going through text applies the half-up rule to the percentage's shortest decimal form.
-- uses: ratio_and_scale
SELECT * REPLACE (round(closed_pct::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS closed_pct)
FROM ratio_and_scale
