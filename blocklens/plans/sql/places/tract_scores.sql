-- Adding 0 times the other count leaves a row out of a sum when that other count is null.
WITH tracts AS (
    SELECT census_block_group[:11] AS tract_code, acs_year, count(*) AS cbg_count,
           sum(hh_total)::BIGINT AS hh_total,
           round(10000 * sum(unemployed + 0 * labor_force)
                 / nullif(sum(labor_force + 0 * unemployed), 0)) AS u,
           round(10000 * sum(rent_burdened_30_plus + 0 * renter_hh_total)
                 / nullif(sum(renter_hh_total), 0)) AS r,
           round(10000 * sum(uninsured_working_age) / sum(insurance_universe)) AS h
    FROM (SELECT DISTINCT * FROM join_topics)
    GROUP BY ALL
)
SELECT tract_code, acs_year, cbg_count, hh_total,
       u / 100 AS unemployment_rate_pct, r / 100 AS rent_burden_rate_pct,
       h / 100 AS uninsured_rate_pct,
       round((11000 * ifnull(u, 0) + 4125 * ifnull(r, 0) + 6800 * h) / 100000) / 10
           AS adversity_score,
       if(adversity_score >= 50, 'High Risk', 'Low Risk') AS risk_label
FROM tracts
WHERE hh_total > 50
