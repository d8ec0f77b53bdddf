SELECT dr_no, area_name, upper(area_name) AS division FROM incidents_a
