-- uses: delivered
SELECT dr_no, vict_age, age_group FROM delivered WHERE source = 'a'
