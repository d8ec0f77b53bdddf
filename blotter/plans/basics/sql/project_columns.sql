SELECT dr_no, crm_cd_desc, vict_age FROM incidents_a
