SELECT uninsured_rate.* EXCLUDE (uninsured_rate_pct), latitude, longitude
FROM uninsured_rate
JOIN cbg_geographic_data USING (census_block_group)
