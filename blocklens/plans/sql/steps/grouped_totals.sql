SELECT income_tier, acs_year, cbg_count, COLUMNS('^total_') FROM national_summary
