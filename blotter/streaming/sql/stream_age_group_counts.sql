-- uses: age_group_counts
SELECT * FROM age_group_counts
