WITH all_rows AS (
    SELECT 'cbg_b17_2019' AS table_name, * FROM cbg_b17_2019 UNION ALL BY NAME
    SELECT 'cbg_b17_2020' AS table_name, * FROM cbg_b17_2020 UNION ALL BY NAME
    SELECT 'cbg_b19_2019' AS table_name, * FROM cbg_b19_2019 UNION ALL BY NAME
    SELECT 'cbg_b19_2020' AS table_name, * FROM cbg_b19_2020 UNION ALL BY NAME
    SELECT 'cbg_b23_2019' AS table_name, * FROM cbg_b23_2019 UNION ALL BY NAME
    SELECT 'cbg_b23_2020' AS table_name, * FROM cbg_b23_2020 UNION ALL BY NAME
    SELECT 'cbg_b25_2019' AS table_name, * FROM cbg_b25_2019 UNION ALL BY NAME
    SELECT 'cbg_b25_2020' AS table_name, * FROM cbg_b25_2020 UNION ALL BY NAME
    SELECT 'cbg_b27_2019' AS table_name, * FROM cbg_b27_2019 UNION ALL BY NAME
    SELECT 'cbg_b27_2020' AS table_name, * FROM cbg_b27_2020
), cells AS (
    SELECT table_name, column_name, value
    FROM all_rows
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, census_block_group))))
), filled AS (
    SELECT table_name, column_name, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL
    SELECT table_name, 'census_block_group', count(census_block_group) FROM all_rows GROUP BY ALL
)
SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal_position,
       ifnull(n, 0) AS non_null_count,
       column_name[:6] IN ('b23025', 'b25070', 'b27010') AS in_rate_series
FROM information_schema.columns
LEFT JOIN filled USING (table_name, column_name)
WHERE regexp_full_match(table_name, 'cbg_b[0-9]+_(2019|2020)')
ORDER BY table_name, ordinal_position
