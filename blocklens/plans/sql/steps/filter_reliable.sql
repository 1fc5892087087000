SELECT * FROM income_brackets WHERE median_hh_income IS NOT NULL AND hh_total > 50
