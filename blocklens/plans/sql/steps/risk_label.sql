SELECT census_block_group, acs_year, adversity_score, risk_label FROM scored_fact
