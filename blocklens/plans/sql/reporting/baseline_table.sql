SELECT income_tier, format('${:,}', avg_median_income::BIGINT) AS avg_income,
       format('{:.2f}%', avg_unemployment_pct) AS unemployment,
       format('{:.2f}%', avg_rent_burden_pct) AS rent_burden,
       format('{:.2f}%', avg_uninsured_pct) AS uninsured,
       avg_adversity_score AS adversity_score
FROM national_summary
WHERE acs_year = 2019
ORDER BY income_tier
