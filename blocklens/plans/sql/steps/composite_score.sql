SELECT census_block_group, acs_year,
       unemployment_rate_pct, rent_burden_rate_pct, uninsured_rate_pct, adversity_score
FROM scored_fact
