SELECT census_block_group[:5] AS county_code, acs_year,
       row_number() OVER (PARTITION BY county_code, acs_year
                          ORDER BY adversity_score DESC, census_block_group)::INTEGER
           AS county_rank,
       census_block_group, state, county, income_tier, hh_total, adversity_score, risk_label
FROM (SELECT DISTINCT * FROM scored_fact)
QUALIFY county_rank <= 10
