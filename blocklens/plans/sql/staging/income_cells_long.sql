WITH both_years AS (
    SELECT 2019 AS acs_year, * FROM cbg_b19_2019
    UNION ALL BY NAME
    SELECT 2020 AS acs_year, * FROM cbg_b19_2020
), cells AS (
    SELECT DISTINCT *
    FROM both_years
    UNPIVOT (value FOR cell IN (COLUMNS('^.{6}[em][0-9]+$')))
)
SELECT census_block_group, acs_year, cell[:6] AS series_prefix, cell[8:]::INTEGER AS cell_no,
       max(value) FILTER (cell[7] = 'e') AS estimate,
       max(value) FILTER (cell[7] = 'm') AS margin
FROM cells
GROUP BY ALL
HAVING estimate IS NOT NULL
