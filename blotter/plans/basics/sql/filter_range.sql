-- uses: delivered
SELECT dr_no, age FROM delivered WHERE source = 'a' AND age BETWEEN 18 AND 24
