WITH outcomes AS (
    SELECT income_tier, acs_year, outcome, count(value) AS n,
           list(value ORDER BY value NULLS LAST) AS sorted
    FROM scored_fact
    UNPIVOT INCLUDE NULLS (value FOR outcome IN (
        unemployment_rate_pct, rent_burden_rate_pct, uninsured_rate_pct, adversity_score))
    GROUP BY ALL
)
SELECT income_tier, acs_year, outcome, n AS value_count,
       sorted[(10 * n + 99) // 100] AS p10, sorted[(50 * n + 99) // 100] AS p50,
       sorted[(90 * n + 99) // 100] AS p90, sorted[(99 * n + 99) // 100] AS p99
FROM outcomes
