SELECT census_block_group, acs_year, b17001e1 AS poverty_universe, b17001e2 AS below_poverty,
       round(10000 * below_poverty / nullif(poverty_universe, 0)) / 100 AS poverty_rate_pct
FROM (
    SELECT 2019 AS acs_year, * FROM cbg_b17_2019
    UNION ALL BY NAME
    SELECT 2020 AS acs_year, * FROM cbg_b17_2020
)
