SELECT census_block_group, min(acs_year) OVER (PARTITION BY census_block_group) AS first_year,
       acs_year, state, county, median_hh_income, income_tier, adversity_score, risk_label
FROM scored_fact
QUALIFY row_number() OVER (PARTITION BY census_block_group ORDER BY acs_year DESC) = 1
