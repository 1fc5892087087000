SELECT * FROM stack_vintages WHERE acs_year = 2020
