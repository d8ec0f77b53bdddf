SELECT dr_no, date_occ, vict_descent
FROM incidents_a
WHERE date_occ LIKE '%2015%' AND vict_descent IS NOT NULL
