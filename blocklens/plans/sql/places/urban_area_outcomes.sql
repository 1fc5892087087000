SELECT ifnull(urban_area, 'rural') AS urban_area, acs_year, count(*) AS cbg_count,
       sum(hh_total)::BIGINT AS total_households,
       count(*) FILTER (risk_label = 'High Risk') AS high_risk_cbg_count,
       round(avg(round(100 * unemployment_rate_pct))) / 100 AS avg_unemployment_pct,
       round(avg(round(100 * rent_burden_rate_pct))) / 100 AS avg_rent_burden_pct,
       round(avg(round(100 * uninsured_rate_pct))) / 100 AS avg_uninsured_pct,
       round(avg(round(10 * adversity_score))) / 10 AS avg_adversity_score
FROM scored_fact
NATURAL JOIN (SELECT DISTINCT census_block_group, urban_area FROM cbg_geographic_data)
GROUP BY ALL
