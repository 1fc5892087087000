SELECT income_tier,
       unnest(['Unemployment %', 'Rent burden %', 'Uninsured %', 'Adversity score']) AS outcome,
       unnest([avg_unemployment_pct, avg_rent_burden_pct, avg_uninsured_pct,
               avg_adversity_score]) AS value
FROM national_summary
WHERE acs_year = 2020
