-- The Mann-Whitney statistic, from the mid-ranks of the high-risk rows.
WITH features AS (
    SELECT acs_year, risk_label = 'High Risk' AS high,
           unnest(['log_median_income', 'pct_under_25k']) AS feature,
           unnest([-log_median_income, pct_under_25k]) AS poorness
    FROM model_features
    WHERE log_median_income IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER poorer + count(*) OVER poorer) / 2 AS mid_rank
    FROM features
    WINDOW poorer AS (PARTITION BY acs_year, feature ORDER BY poorness)
)
SELECT acs_year, feature,
       count(*) FILTER (high) AS high_risk_rows, count(*) FILTER (NOT high) AS low_risk_rows,
       (sum(mid_rank) FILTER (high) - high_risk_rows * (high_risk_rows + 1) / 2)
           / nullif(high_risk_rows * low_risk_rows, 0) AS auc
FROM ranked
GROUP BY acs_year, feature
