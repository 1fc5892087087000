SELECT census_block_group, acs_year,
       b23025e1 AS pop_16_and_over, b23025e2 AS labor_force, b23025e5 AS unemployed
FROM (
    SELECT 2019 AS acs_year, * FROM cbg_b23_2019
    UNION ALL BY NAME
    SELECT 2020 AS acs_year, * FROM cbg_b23_2020
)
