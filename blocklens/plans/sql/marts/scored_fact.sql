-- With the rates in hundredths, the weights and scales come to 1.1, 0.4125 and 0.68 per percent.
WITH matched AS (
    SELECT *,
           coalesce(round(100 * unemployment_rate_pct), 0) AS u,
           coalesce(round(100 * rent_burden_rate_pct), 0) AS r,
           coalesce(round(100 * uninsured_rate_pct), 0) AS h
    FROM filter_reliable
    JOIN labor_housing USING (census_block_group, acs_year)
    JOIN health_geo USING (census_block_group, acs_year)
)
SELECT census_block_group, acs_year, state, county, latitude, longitude,
       median_hh_income, income_tier, hh_total,
       hh_under_25k, hh_25k_to_50k, hh_50k_to_100k, hh_over_100k,
       labor_force, unemployed, unemployment_rate_pct,
       renter_hh_total, rent_burdened_30_plus, rent_severely_burdened, rent_burden_rate_pct,
       uninsured_working_age, uninsured_rate_pct,
       round((11000 * u + 4125 * r + 6800 * h) / 100000) / 10 AS adversity_score,
       if(adversity_score >= 50, 'High Risk', 'Low Risk') AS risk_label
FROM matched
