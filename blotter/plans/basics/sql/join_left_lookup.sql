SELECT dr_no, vict_descent, vict_descent_full
FROM incidents_a LEFT JOIN descent_codes USING (vict_descent)
