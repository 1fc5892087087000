WITH by_tier AS (
    SELECT income_tier,
           unnest(['cbg_count', 'high_risk_cbg_count', 'avg_unemployment_pct',
                   'avg_rent_burden_pct', 'avg_uninsured_pct', 'avg_adversity_score']) AS measure,
           acs_year,
           unnest([cbg_count, high_risk_cbg_count, avg_unemployment_pct,
                   avg_rent_burden_pct, avg_uninsured_pct, avg_adversity_score]) AS value
    FROM national_summary
), points AS (
    SELECT * FROM by_tier
    UNION ALL
    SELECT 'All tiers', measure, acs_year, sum(value)
    FROM by_tier
    WHERE measure LIKE '%count'
    GROUP BY ALL
)
SELECT a.*, b.value AS previous_value,
       round(100 * (a.value - b.value))::BIGINT / 100 AS difference,
       round(1000 * round(100 * difference) / nullif(round(100 * b.value), 0))::BIGINT / 10
           AS change_pct
FROM points AS a
LEFT JOIN points AS b
    ON a.income_tier = b.income_tier AND a.measure = b.measure AND a.acs_year = b.acs_year + 1
