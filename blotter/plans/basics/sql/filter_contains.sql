SELECT dr_no, crm_cd_desc FROM incidents_a WHERE crm_cd_desc LIKE '%AGGRAVATED ASSAULT%'
