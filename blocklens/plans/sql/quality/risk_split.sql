SELECT risk_label, acs_year, count(*) AS cbg_count FROM scored_fact GROUP BY ALL ORDER BY 2, 1
