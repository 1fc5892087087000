-- A path is a block group's two labels as letters: H for high, L for low and - for no row.
WITH paths AS (
    SELECT census_block_group[:2] AS code,
           ifnull(max(risk_label[1]) FILTER (acs_year = 2019), '-') ||
           ifnull(max(risk_label[1]) FILTER (acs_year = 2020), '-') AS path
    FROM scored_fact
    GROUP BY census_block_group
)
SELECT ifnull(code, 'all') AS state_code,
       count(*) FILTER (path[1] = 'H') AS high_2019,
       count(*) FILTER (path[2] = 'H') AS high_2020,
       count(*) FILTER (path = 'HH') AS stayed_high,
       count(*) FILTER (path = 'LH') AS became_high,
       count(*) FILTER (path = 'HL') AS became_low,
       count(*) FILTER (path = '-H') AS entered_high,
       count(*) FILTER (path = 'H-') AS left_high
FROM paths
GROUP BY ROLLUP (code)
