SELECT income_tier, acs_year,
       count(*) AS cbg_count,
       round(avg(median_hh_income)) AS avg_median_income,
       sum(hh_total)::BIGINT AS total_households,
       round(avg(round(100 * unemployment_rate_pct))) / 100 AS avg_unemployment_pct,
       sum(unemployed)::BIGINT AS total_unemployed,
       round(avg(round(100 * rent_burden_rate_pct))) / 100 AS avg_rent_burden_pct,
       sum(rent_burdened_30_plus)::BIGINT AS total_rent_burdened_hh,
       sum(rent_severely_burdened)::BIGINT AS total_severely_burdened_hh,
       round(avg(round(100 * uninsured_rate_pct))) / 100 AS avg_uninsured_pct,
       sum(uninsured_working_age)::BIGINT AS total_uninsured,
       count(*) FILTER (risk_label = 'High Risk') AS high_risk_cbg_count,
       cbg_count - high_risk_cbg_count AS low_risk_cbg_count,
       round(1000 * high_risk_cbg_count / cbg_count) / 10 AS high_risk_pct,
       round(avg(round(10 * adversity_score))) / 10 AS avg_adversity_score
FROM scored_fact
GROUP BY income_tier, acs_year
ORDER BY acs_year, avg_median_income
