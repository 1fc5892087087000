SELECT attach_county.*, latitude, longitude
FROM attach_county
JOIN cbg_geographic_data USING (census_block_group)
WHERE insurance_universe > 0
