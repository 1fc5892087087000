SELECT acs_year, round(avg(round(100 * uninsured_rate_pct))) / 100 AS avg_uninsured_rate
FROM health_geo
GROUP BY ALL
