-- uses: delivered
SELECT dr_no, vict_age, age FROM delivered WHERE source = 'a'
