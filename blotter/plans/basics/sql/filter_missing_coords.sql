SELECT dr_no, lon, lat FROM incidents_a WHERE lon <> '0' AND lat <> '0'
