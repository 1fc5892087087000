SELECT DISTINCT * FROM labor_housing
