SELECT income_tier, acs_year, format('${:,}', avg_median_income::BIGINT) AS avg_income,
       avg_unemployment_pct AS "unemployed_%", avg_rent_burden_pct AS "rent_burden_%",
       avg_uninsured_pct AS "uninsured_%", avg_adversity_score AS adversity_score,
       high_risk_pct AS "high_risk_%"
FROM national_summary
ORDER BY acs_year, avg_median_income
