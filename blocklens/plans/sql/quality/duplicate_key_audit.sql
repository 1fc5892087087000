WITH loaded(table_name, census_block_group) AS (
    SELECT 'cbg_b17_2019', census_block_group FROM cbg_b17_2019 UNION ALL
    SELECT 'cbg_b17_2020', census_block_group FROM cbg_b17_2020 UNION ALL
    SELECT 'cbg_b19_2019', census_block_group FROM cbg_b19_2019 UNION ALL
    SELECT 'cbg_b19_2020', census_block_group FROM cbg_b19_2020 UNION ALL
    SELECT 'cbg_b23_2019', census_block_group FROM cbg_b23_2019 UNION ALL
    SELECT 'cbg_b23_2020', census_block_group FROM cbg_b23_2020 UNION ALL
    SELECT 'cbg_b25_2019', census_block_group FROM cbg_b25_2019 UNION ALL
    SELECT 'cbg_b25_2020', census_block_group FROM cbg_b25_2020 UNION ALL
    SELECT 'cbg_b27_2019', census_block_group FROM cbg_b27_2019 UNION ALL
    SELECT 'cbg_b27_2020', census_block_group FROM cbg_b27_2020 UNION ALL
    SELECT 'cbg_geographic_data', census_block_group FROM cbg_geographic_data
), repeated AS (
    SELECT *, count(*) AS copies FROM loaded GROUP BY ALL HAVING copies > 1
)
SELECT table_name, census_block_group, copies,
       count(acs_year) FILTER (table_name = 'cbg_geographic_data'
                               OR table_name[-4:] = acs_year::VARCHAR) AS fact_rows
FROM repeated
LEFT JOIN scored_fact USING (census_block_group)
GROUP BY ALL
