-- uses: delivered
SELECT dr_no, date_rptd, date_occ, reported_at, occurred_at FROM delivered WHERE source = 'a'
