SELECT income_tier, acs_year, threshold,
       count(*) FILTER (adversity_score >= threshold) AS high_risk_cbg_count,
       sum(if(adversity_score >= threshold, hh_total, 0))::BIGINT AS high_risk_households,
       round(1000 * high_risk_cbg_count / count(*)) / 10 AS high_risk_pct
FROM (SELECT *, unnest(range(5, 101, 5))::INTEGER AS threshold FROM scored_fact)
GROUP BY income_tier, acs_year, threshold
