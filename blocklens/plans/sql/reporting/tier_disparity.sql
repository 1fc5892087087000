SELECT acs_year, measure,
       max(value) FILTER (income_tier ^@ 'Tier 1') AS tier1_value,
       max(value) FILTER (income_tier ^@ 'Tier 4') AS tier4_value,
       round(10 * round(100 * tier1_value) / nullif(round(100 * tier4_value), 0))::BIGINT / 10
           AS ratio
FROM vintage_change
WHERE measure ^@ 'avg_'
GROUP BY acs_year, measure
