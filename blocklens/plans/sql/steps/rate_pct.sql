SELECT census_block_group, acs_year,
       round(10000 * hh_under_25k / hh_total) / 100 AS hh_under_25k_pct,
       round(10000 * hh_25k_to_50k / hh_total) / 100 AS hh_25k_to_50k_pct,
       round(10000 * hh_50k_to_100k / hh_total) / 100 AS hh_50k_to_100k_pct,
       round(10000 * hh_over_100k / hh_total) / 100 AS hh_over_100k_pct
FROM income_brackets
