SELECT uninsured_rate.*, state, county
FROM uninsured_rate
JOIN cbg_fips_codes ON census_block_group[:5] = lpad(state_fips, 2, '0') || county_fips
