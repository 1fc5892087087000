SELECT income_tier, acs_year, COLUMNS('^avg_') FROM national_summary
