SELECT collapse_brackets.*, income_tier
FROM collapse_brackets
JOIN (SELECT DISTINCT * FROM assign_tier) USING (census_block_group, acs_year)
WHERE hh_total > 0
