SELECT table_name, column_name[:6] AS series_prefix, count(*)::INTEGER AS column_count,
       sum(non_null_count)::BIGINT AS non_null_count
FROM column_profile
WHERE column_name != 'census_block_group'
GROUP BY ALL
ORDER BY table_name, series_prefix
