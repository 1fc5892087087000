SELECT cells_per_degree,
       floor(latitude * cells_per_degree)::INTEGER AS lat_cell,
       floor(longitude * cells_per_degree)::INTEGER AS lon_cell,
       acs_year, count(*) AS cbg_count, sum(hh_total)::BIGINT AS total_households,
       count(*) FILTER (risk_label = 'High Risk') AS high_risk_cbg_count,
       round(avg(round(10 * adversity_score))) / 10 AS avg_adversity_score
FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM scored_fact)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
