SELECT census_block_group, acs_year, b27010e1 AS insurance_universe,
       ifnull(list_sum([b27010e17, b27010e33]), 0)::BIGINT AS uninsured_working_age,
       round(10000 * uninsured_working_age / nullif(insurance_universe, 0)) / 100
           AS uninsured_rate_pct
FROM (
    SELECT 2019 AS acs_year, * FROM cbg_b27_2019
    UNION ALL BY NAME
    SELECT 2020 AS acs_year, * FROM cbg_b27_2020
)
