WITH wanted AS (
    SELECT topic, measure, unnest([2019, 2020]) AS acs_year
    FROM (VALUES ('unemployment', 'avg_unemployment_pct'), ('rent_burden', 'avg_rent_burden_pct'),
                 ('adversity', 'avg_adversity_score')) AS topics(topic, measure)
), growth AS (
    SELECT count(*) FILTER (acs_year = 2020) AS late, count(*) FILTER (acs_year = 2019) AS early
    FROM scored_fact
    WHERE risk_label = 'High Risk'
)
SELECT topic || '_' || acs_year AS finding, tier1_value AS value, tier4_value AS compared_to,
       format('{:.1f}x', ratio) AS headline
FROM wanted
LEFT JOIN tier_disparity USING (acs_year, measure)
UNION ALL
SELECT 'high_risk_growth', late, early,
       format('{:+d}%', round(100 * (late - early) / nullif(early, 0))::BIGINT)
FROM growth
UNION ALL SELECT 'total_rows', total_rows, NULL, NULL FROM coverage_summary
UNION ALL SELECT 'state_count', state_count, NULL, NULL FROM coverage_summary
