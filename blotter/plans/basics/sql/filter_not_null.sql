SELECT dr_no, vict_descent FROM incidents_a WHERE vict_descent IS NOT NULL
