SELECT income_tier, a.avg_median_income,
       a.avg_unemployment_pct AS avg_unemp_2019, b.avg_unemployment_pct AS avg_unemp_2020,
       a.avg_rent_burden_pct AS avg_rent_2019, b.avg_rent_burden_pct AS avg_rent_2020,
       a.avg_uninsured_pct AS avg_uninsu_2019, b.avg_uninsured_pct AS avg_uninsu_2020,
       a.avg_adversity_score AS adversity_2019, b.avg_adversity_score AS adversity_2020,
       a.cbg_count AS cbg_count_2019, b.cbg_count AS cbg_count_2020
FROM (SELECT * FROM national_summary WHERE acs_year = 2019) AS a
FULL JOIN (SELECT * FROM national_summary WHERE acs_year = 2020) AS b USING (income_tier)
