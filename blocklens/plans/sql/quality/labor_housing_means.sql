SELECT acs_year,
       round(avg(round(100 * unemployment_rate_pct))) / 100 AS avg_unemployment,
       round(avg(round(100 * rent_burden_rate_pct))) / 100 AS avg_rent_burden
FROM labor_housing
GROUP BY ALL
ORDER BY acs_year
