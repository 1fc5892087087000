SELECT census_block_group, acs_year, b25091e1 AS owner_hh_total,
       ifnull(list_sum([b25091e9, b25091e10]), 0)::BIGINT AS owner_burdened,
       round(10000 * owner_burdened / nullif(owner_hh_total, 0)) / 100 AS owner_burden_rate_pct
FROM (
    SELECT 2019 AS acs_year, * FROM cbg_b25_2019
    UNION ALL BY NAME
    SELECT 2020 AS acs_year, * FROM cbg_b25_2020
)
