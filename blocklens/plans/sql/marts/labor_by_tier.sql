SELECT income_tier, acs_year, cbg_count, avg_unemployment_pct, total_unemployed
FROM national_summary
