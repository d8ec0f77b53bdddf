-- uses: cases
SELECT
    row_number() OVER (ORDER BY occ_date DESC NULLS LAST, occ_time DESC NULLS LAST, dr_no)
        AS row_no,
    *
FROM (
    SELECT
        dr_no,
        day AS occ_date,
        CASE WHEN regexp_full_match(time_occ, ' *[+-]?\d+ *') THEN TRY_CAST(time_occ AS INT) END
            AS occ_time
    FROM cases
)
