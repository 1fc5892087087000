SELECT 1 AS layer, table_name AS object_name, row_count, column_count FROM snapshot_tables
UNION ALL SELECT 2, 'income_brackets', count(*), 9 FROM income_brackets
UNION ALL SELECT 2, 'labor_housing', count(*), 10 FROM labor_housing
UNION ALL SELECT 2, 'health_geo', count(*), 9 FROM health_geo
UNION ALL SELECT 3, 'scored_fact', count(*), 24 FROM scored_fact
UNION ALL SELECT 3, 'national_summary', count(*), 16 FROM national_summary
