-- uses: delivered
SELECT dr_no, date_occ, year FROM delivered WHERE source = 'a'
