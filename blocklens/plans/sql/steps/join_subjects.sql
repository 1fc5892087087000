SELECT * EXCLUDE (unemployment_rate_pct, rent_burden_rate_pct) FROM labor_housing
