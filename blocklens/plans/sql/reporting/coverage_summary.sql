SELECT count(*) AS total_rows, count(DISTINCT state) AS state_count,
       min(acs_year) AS first_year, max(acs_year) AS last_year,
       count(*) FILTER (risk_label = 'High Risk') AS high_risk_rows,
       round(1000 * high_risk_rows / nullif(total_rows, 0)) / 10 AS high_risk_pct
FROM scored_fact
