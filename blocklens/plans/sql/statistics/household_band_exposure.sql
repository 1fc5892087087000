WITH bands AS (
    SELECT acs_year, risk_label, adversity_score, income_band, n
    FROM scored_fact
    UNPIVOT (n FOR income_band IN (hh_under_25k, hh_25k_to_50k, hh_50k_to_100k, hh_over_100k))
)
SELECT acs_year, income_band, sum(n)::BIGINT AS households,
       sum(if(risk_label = 'High Risk', n, 0))::BIGINT AS high_risk_households,
       round(10000 * high_risk_households / nullif(households, 0)) / 100 AS high_risk_pct,
       round(sum(n * round(10 * adversity_score)) / nullif(households, 0)) / 10
           AS weighted_adversity_score
FROM bands
GROUP BY acs_year, income_band
