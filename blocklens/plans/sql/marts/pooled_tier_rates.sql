-- Adding 0 times the other count leaves a row out of a sum when that other count is null.
SELECT income_tier, acs_year, count(*) AS cbg_count,
       round(10000 * sum(unemployed + 0 * labor_force)
             / nullif(sum(labor_force + 0 * unemployed), 0)) / 100 AS unemployment_pct,
       round(10000 * sum(rent_burdened_30_plus + 0 * renter_hh_total)
             / nullif(sum(renter_hh_total), 0)) / 100 AS rent_burden_pct,
       round(10000 * sum(uninsured_working_age) / sum(insurance_universe)) / 100 AS uninsured_pct,
       round(10000 * sum(below_poverty + 0 * poverty_universe)
             / nullif(sum(poverty_universe + 0 * below_poverty), 0)) / 100 AS poverty_pct,
       round(10000 * sum(owner_burdened + 0 * owner_hh_total)
             / nullif(sum(owner_hh_total), 0)) / 100 AS owner_burden_pct
FROM (SELECT DISTINCT * FROM scored_fact)
NATURAL LEFT JOIN (SELECT DISTINCT census_block_group, acs_year, insurance_universe FROM health_geo)
NATURAL LEFT JOIN (SELECT DISTINCT * FROM poverty_rate)
NATURAL LEFT JOIN (SELECT DISTINCT * FROM owner_burden)
GROUP BY ALL
