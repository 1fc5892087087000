WITH rates AS (
    SELECT *,
           coalesce(round(100 * unemployment_rate_pct), 0) AS u,
           coalesce(round(100 * rent_burden_rate_pct), 0) AS r,
           coalesce(round(100 * uninsured_rate_pct), 0) AS h,
           unnest(range(10, 90, 10))::INTEGER AS unemployment_weight
    FROM scored_fact
), weighted AS (
    SELECT *, unnest(range(10, 100 - unemployment_weight, 10))::INTEGER AS rent_weight FROM rates
), trials AS (
    SELECT *, 100 - unemployment_weight - rent_weight AS uninsured_weight,
           round((40 * unemployment_weight * u + 15 * rent_weight * r + 24 * uninsured_weight * h)
                 / 12000) AS tenths
    FROM weighted
)
SELECT unemployment_weight, rent_weight, uninsured_weight, income_tier, acs_year,
       count(*) FILTER (tenths >= 500) AS high_risk_cbg_count,
       count(*) FILTER ((tenths >= 500) != (risk_label = 'High Risk')) AS relabelled_count,
       round(avg(tenths)) / 10 AS avg_adversity_score
FROM trials
GROUP BY ALL
