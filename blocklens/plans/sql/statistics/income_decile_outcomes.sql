WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY acs_year ORDER BY median_hh_income) - 1 AS poorer,
           count(*) OVER (PARTITION BY acs_year) AS n
    FROM scored_fact
)
SELECT acs_year, (1 + 10 * poorer // n)::INTEGER AS income_decile, count(*) AS cbg_count,
       min(median_hh_income) AS min_income, max(median_hh_income) AS max_income,
       count(*) FILTER (risk_label = 'High Risk') AS high_risk_cbg_count,
       round(avg(round(100 * unemployment_rate_pct))) / 100 AS avg_unemployment_pct,
       round(avg(round(100 * rent_burden_rate_pct))) / 100 AS avg_rent_burden_pct,
       round(avg(round(100 * uninsured_rate_pct))) / 100 AS avg_uninsured_pct,
       round(avg(round(10 * adversity_score))) / 10 AS avg_adversity_score
FROM ranked
GROUP BY ALL
