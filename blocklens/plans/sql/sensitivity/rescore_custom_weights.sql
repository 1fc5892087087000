-- Weights of 0.24, 0.24 and 0.52 come to 0.8, 0.3 and 1.04 points per percent.
WITH rates AS (
    SELECT DISTINCT *,
           coalesce(round(100 * unemployment_rate_pct), 0) AS u,
           coalesce(round(100 * rent_burden_rate_pct), 0) AS r,
           coalesce(round(100 * uninsured_rate_pct), 0) AS h
    FROM scored_fact
)
SELECT census_block_group, acs_year, adversity_score, risk_label,
       round((80 * u + 30 * r + 104 * h) / 1000) / 10 AS custom_score,
       if(custom_score >= 50, 'High Risk', 'Low Risk') AS custom_label,
       custom_label != risk_label AS label_changed
FROM rates
