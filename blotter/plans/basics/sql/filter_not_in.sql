SELECT dr_no, status_desc FROM incidents_a WHERE status_desc NOT IN ('Invest Cont', 'UNK')
