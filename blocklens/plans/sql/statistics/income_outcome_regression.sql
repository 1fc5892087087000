WITH outcomes AS (
    SELECT acs_year, outcome, y,
           CASE WHEN median_hh_income >= 0 AND y IS NOT NULL THEN ln(1 + median_hh_income) END AS x
    FROM (SELECT DISTINCT * FROM scored_fact)
    UNPIVOT INCLUDE NULLS (y FOR outcome IN (
        unemployment_rate_pct, rent_burden_rate_pct, uninsured_rate_pct, adversity_score))
)
SELECT acs_year, outcome, count(x) AS row_count,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1, corr(y, x), NULL)
           AS correlation
FROM outcomes
GROUP BY ALL
