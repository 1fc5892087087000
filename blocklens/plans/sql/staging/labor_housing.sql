SELECT * FROM unemployment_rate JOIN rent_burden USING (census_block_group, acs_year)
WHERE pop_16_and_over > 0
