WITH rates AS (
    SELECT DISTINCT *,
           coalesce(round(100 * unemployment_rate_pct), 0) AS u,
           coalesce(round(100 * rent_burden_rate_pct), 0) AS r,
           coalesce(round(100 * uninsured_rate_pct), 0) AS h
    FROM scored_fact
)
SELECT census_block_group, acs_year, adversity_score,
       11000 * u / 1000000 AS unemployment_points,
       4125 * r / 1000000 AS rent_points,
       6800 * h / 1000000 AS uninsured_points,
       CASE WHEN u = 0 AND r = 0 AND h = 0 THEN 'none'
            WHEN unemployment_points >= greatest(rent_points, uninsured_points) THEN 'unemployment'
            WHEN rent_points >= uninsured_points THEN 'rent'
            ELSE 'uninsured' END AS main_driver,
       3 - list_count([unemployment_rate_pct, rent_burden_rate_pct, uninsured_rate_pct])::INTEGER
           AS missing_rates
FROM rates
