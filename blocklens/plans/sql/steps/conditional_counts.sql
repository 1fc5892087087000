SELECT income_tier, acs_year, high_risk_cbg_count, low_risk_cbg_count FROM national_summary
