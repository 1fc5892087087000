SELECT * EXCLUDE (load_no) FROM append_vintage WHERE load_no = 2 AND acs_year = 2020
