SELECT income_tier, acs_year, high_risk_pct FROM national_summary
