-- The income rows with their amounts as numbers.
SELECT
    *,
    zip_code AS zcta10,
    regexp_replace(estimated_median_income, '[$,]', '', 'g') AS digits,
    CASE WHEN regexp_full_match(digits, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN TRY_CAST(digits AS DOUBLE) END AS median_income
FROM zip_income
