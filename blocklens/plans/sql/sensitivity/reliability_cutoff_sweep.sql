WITH rates AS (
    SELECT *,
           coalesce(round(100 * unemployment_rate_pct), 0) AS u,
           coalesce(round(100 * rent_burden_rate_pct), 0) AS r,
           coalesce(round(100 * uninsured_rate_pct), 0) AS h,
           round((11000 * u + 4125 * r + 6800 * h) / 100000) AS tenths,
           unnest([0, 25, 50, 100, 200, 500]) AS min_households
    FROM income_brackets
    JOIN labor_housing USING (census_block_group, acs_year)
    JOIN health_geo USING (census_block_group, acs_year)
    WHERE median_hh_income IS NOT NULL
)
SELECT min_households, income_tier, acs_year, count(*) AS cbg_count,
       count(*) FILTER (tenths >= 500) AS high_risk_cbg_count,
       round(avg(tenths)) / 10 AS avg_adversity_score
FROM rates
WHERE hh_total > min_households
GROUP BY ALL
