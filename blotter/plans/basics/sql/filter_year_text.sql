SELECT dr_no, date_occ FROM incidents_a WHERE date_occ LIKE '%2010%'
