WITH seen AS (
    SELECT DISTINCT census_block_group,
           census_block_group IN (SELECT census_block_group FROM cbg_b19_2019) AS early,
           census_block_group IN (SELECT census_block_group FROM cbg_b19_2020) AS late,
           census_block_group IN (SELECT census_block_group FROM cbg_geographic_data) AS mapped
    FROM stack_vintages
)
SELECT census_block_group[:2] AS state_code,
       count(*) FILTER (early AND late) AS both_years,
       count(*) FILTER (NOT late) AS only_2019,
       count(*) FILTER (NOT early) AS only_2020,
       count(*) FILTER (early AND NOT mapped) AS unmapped_2019,
       count(*) FILTER (late AND NOT mapped) AS unmapped_2020
FROM seen
GROUP BY ALL
