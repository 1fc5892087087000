SELECT count(*) - count(median_hh_income) AS null_median_income FROM income_brackets
