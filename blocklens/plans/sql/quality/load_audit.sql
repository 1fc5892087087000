WITH sizes(table_name, row_count) AS (
    SELECT 'cbg_b17_2019', count(*) FROM cbg_b17_2019 UNION ALL
    SELECT 'cbg_b17_2020', count(*) FROM cbg_b17_2020 UNION ALL
    SELECT 'cbg_b19_2019', count(*) FROM cbg_b19_2019 UNION ALL
    SELECT 'cbg_b19_2020', count(*) FROM cbg_b19_2020 UNION ALL
    SELECT 'cbg_b23_2019', count(*) FROM cbg_b23_2019 UNION ALL
    SELECT 'cbg_b23_2020', count(*) FROM cbg_b23_2020 UNION ALL
    SELECT 'cbg_b25_2019', count(*) FROM cbg_b25_2019 UNION ALL
    SELECT 'cbg_b25_2020', count(*) FROM cbg_b25_2020 UNION ALL
    SELECT 'cbg_b27_2019', count(*) FROM cbg_b27_2019 UNION ALL
    SELECT 'cbg_b27_2020', count(*) FROM cbg_b27_2020 UNION ALL
    SELECT 'cbg_fips_codes', count(*) FROM cbg_fips_codes UNION ALL
    SELECT 'cbg_geographic_data', count(*) FROM cbg_geographic_data
)
SELECT *
FROM (VALUES ('%'), ('%CBG_FIPS%')) AS patterns(name_pattern)
JOIN sizes ON table_name ILIKE name_pattern
