WITH filled AS (
    SELECT table_name, sum(non_null_count) AS cells FROM column_profile GROUP BY ALL
    UNION ALL
    SELECT 'cbg_fips_codes', sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cbg_fips_codes)
    UNION ALL
    SELECT 'cbg_geographic_data', sum(list_count([*COLUMNS(*)]))
    FROM (SELECT COLUMNS(*)::VARCHAR FROM cbg_geographic_data)
), widths AS (
    SELECT table_name, count(*)::INTEGER AS column_count
    FROM information_schema.columns
    GROUP BY ALL
)
SELECT table_name, row_count, column_count,
       (row_count * column_count - ifnull(cells, 0))::BIGINT AS null_cells
FROM load_audit
JOIN filled USING (table_name)
JOIN widths USING (table_name)
WHERE name_pattern = '%'
