SELECT count(DISTINCT state) AS state_count FROM health_geo
