SELECT * EXCLUDE (income_tier), income_tier
FROM income_brackets
JOIN labor_housing USING (census_block_group, acs_year)
JOIN health_geo USING (census_block_group, acs_year)
