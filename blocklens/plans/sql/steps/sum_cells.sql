SELECT census_block_group, acs_year, median_hh_income, hh_total,
       hh_under_25k + hh_25k_to_50k + hh_50k_to_100k + hh_over_100k AS hh_in_brackets
FROM collapse_brackets
