SELECT census_block_group, acs_year, b25070e1 AS renter_hh_total,
       ifnull(list_sum([b25070e9, b25070e10]), 0)::BIGINT AS rent_burdened_30_plus,
       ifnull(b25070e10, 0) AS rent_severely_burdened,
       round(10000 * rent_burdened_30_plus / nullif(b25070e1, 0)) / 100 AS rent_burden_rate_pct
FROM (
    SELECT 2019 AS acs_year, * FROM cbg_b25_2019
    UNION ALL BY NAME
    SELECT 2020 AS acs_year, * FROM cbg_b25_2020
)
