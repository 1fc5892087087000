SELECT income_tier, acs_year, cbg_count, avg_uninsured_pct, total_uninsured FROM national_summary
