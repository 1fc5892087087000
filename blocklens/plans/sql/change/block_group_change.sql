SELECT census_block_group, b.median_hh_income - a.median_hh_income AS income_change,
       round(100 * (b.unemployment_rate_pct - a.unemployment_rate_pct)) / 100
           AS unemployment_change,
       round(100 * (b.rent_burden_rate_pct - a.rent_burden_rate_pct)) / 100 AS rent_burden_change,
       round(100 * (b.uninsured_rate_pct - a.uninsured_rate_pct)) / 100 AS uninsured_change,
       round(10 * (b.adversity_score - a.adversity_score)) / 10 AS score_change,
       a.risk_label AS label_2019, b.risk_label AS label_2020
FROM (SELECT DISTINCT * FROM scored_fact WHERE acs_year = 2019) AS a
JOIN (SELECT DISTINCT * FROM scored_fact WHERE acs_year = 2020) AS b USING (census_block_group)
