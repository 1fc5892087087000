WITH states AS (
    SELECT state, acs_year,
           count(*) FILTER (income_tier ^@ 'Tier 1') AS tier1_count,
           count(*) FILTER (income_tier ^@ 'Tier 4') AS tier4_count,
           round(avg(round(10 * adversity_score)) FILTER (income_tier ^@ 'Tier 1')) / 10
               AS tier1_score,
           round(avg(round(10 * adversity_score)) FILTER (income_tier ^@ 'Tier 4')) / 10
               AS tier4_score,
           round(10 * round(10 * tier1_score) / nullif(round(10 * tier4_score), 0)) / 10 AS ratio
    FROM scored_fact
    WHERE state IS NOT NULL
    GROUP BY state, acs_year
)
SELECT *,
       if(ratio IS NULL, NULL,
          rank() OVER (PARTITION BY acs_year ORDER BY ratio DESC NULLS LAST))::INTEGER
           AS disparity_rank
FROM states
