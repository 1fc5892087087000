WITH block_groups AS (
    SELECT census_block_group[:5] AS county_code, acs_year, greatest(hh_under_25k, 0) AS poor,
           greatest(hh_25k_to_50k, 0) + greatest(hh_50k_to_100k, 0) + greatest(hh_over_100k, 0)
               AS other,
           poor / nullif(sum(poor) OVER county, 0) AS of_poor,
           other / nullif(sum(other) OVER county, 0) AS of_other
    FROM (SELECT DISTINCT * FROM income_brackets)
    WINDOW county AS (PARTITION BY census_block_group[:5], acs_year)
)
SELECT county_code, acs_year, sum(poor)::BIGINT AS low_income_households,
       sum(other)::BIGINT AS other_households, count(*) AS cbg_count,
       sum(abs(of_poor - of_other)) / 2 AS dissimilarity,
       sum(of_poor * poor / nullif(poor + other, 0)) AS isolation
FROM block_groups
GROUP BY ALL
