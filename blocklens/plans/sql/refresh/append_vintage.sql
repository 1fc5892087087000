SELECT load_no, acs_year, count(*) AS row_count,
       count(*) FILTER (risk_label = 'High Risk') AS high_risk_rows,
       sum(hh_total)::BIGINT AS total_households
FROM scored_fact
JOIN (VALUES (1, 2019), (2, 2019), (2, 2020), (3, 2019), (3, 2020)) AS loaded(load_no, acs_year)
    USING (acs_year)
GROUP BY ALL
