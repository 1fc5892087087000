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
), yearly AS (
    SELECT table_name[5:7] AS subject, table_name[-4:] AS vintage, column_name,
           round(10000 * (row_count - non_null_count) / nullif(row_count, 0)) / 100 AS null_pct,
           round(100 * sum(value) / count(value)) / 100 AS mean
    FROM column_profile
    JOIN load_audit USING (table_name)
    LEFT JOIN cells USING (table_name, column_name)
    WHERE regexp_full_match(column_name, '.{6}e[0-9]+')
    GROUP BY ALL
)
SELECT subject, column_name,
       CASE WHEN min(vintage) = '2020' THEN 'added'
            WHEN max(vintage) = '2019' THEN 'removed' ELSE 'kept' END AS status,
       max(null_pct) FILTER (vintage = '2019') AS null_pct_2019,
       max(null_pct) FILTER (vintage = '2020') AS null_pct_2020,
       max(mean) FILTER (vintage = '2019') AS mean_2019,
       max(mean) FILTER (vintage = '2020') AS mean_2020
FROM yearly
GROUP BY ALL
