SELECT income_tier, acs_year, count(*) AS cbg_count FROM income_brackets GROUP BY ALL ORDER BY 2, 1
