SELECT DISTINCT census_block_group, acs_year,
       CASE WHEN median_hh_income >= 0 THEN ln(1 + median_hh_income) END AS log_median_income,
       hh_under_25k / hh_total AS pct_under_25k, risk_label
FROM scored_fact
