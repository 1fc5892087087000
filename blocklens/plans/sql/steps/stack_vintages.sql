SELECT census_block_group, acs_year, b19001e1, b19013e1,
       b19001e2, b19001e3, b19001e4, b19001e5, b19001e6, b19001e7, b19001e8, b19001e9,
       b19001e10, b19001e11, b19001e12, b19001e13, b19001e14, b19001e15, b19001e16, b19001e17
FROM (
    SELECT 2019 AS acs_year, * FROM cbg_b19_2019
    UNION ALL BY NAME
    SELECT 2020 AS acs_year, * FROM cbg_b19_2020
)
