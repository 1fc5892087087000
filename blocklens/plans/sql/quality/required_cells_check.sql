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
), documented AS (
    SELECT unnest(['b17001e1', 'b17001e2'] || ['b19001e' || n FOR n IN range(1, 18)] ||
                  ['b19013e1', 'b19083e1', 'b23025e1', 'b23025e2', 'b23025e5',
                   'b25070e1', 'b25070e9', 'b25070e10', 'b25091e1', 'b25091e9', 'b25091e10',
                   'b27010e1', 'b27010e17', 'b27010e33']) AS column_name
), required AS (
    SELECT table_name, column_name, row_count
    FROM documented
    JOIN load_audit ON table_name[5:7] = column_name[:3]
)
SELECT table_name, column_name, non_null_count IS NOT NULL AS is_present,
       row_count - non_null_count AS null_count, min(value) AS min_value, max(value) AS max_value
FROM required
LEFT JOIN column_profile USING (table_name, column_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
