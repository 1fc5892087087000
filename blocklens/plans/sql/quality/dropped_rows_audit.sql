WITH lost AS (
    SELECT DISTINCT census_block_group, acs_year, b19001e1, b19013e1,
           acs_year || census_block_group AS id
    FROM stack_vintages
    ANTI JOIN scored_fact USING (census_block_group, acs_year)
)
SELECT census_block_group, acs_year,
       CASE WHEN (b19001e1 > 0) IS NOT TRUE THEN 'no_households'
            WHEN b19013e1 IS NULL THEN 'no_median'
            WHEN b19001e1 <= 50 THEN 'few_households'
            WHEN id NOT IN (SELECT acs_year || census_block_group FROM unemployment_rate
                            WHERE pop_16_and_over > 0)
                THEN 'no_labor'
            WHEN id NOT IN (SELECT acs_year || census_block_group FROM rent_burden)
                THEN 'no_housing'
            WHEN id NOT IN (SELECT acs_year || census_block_group FROM uninsured_rate
                            WHERE insurance_universe > 0)
                THEN 'no_insurance'
            WHEN id NOT IN (SELECT acs_year || census_block_group FROM attach_county)
                THEN 'no_county'
            ELSE 'no_centroid' END AS reason,
       b19001e1 AS hh_total
FROM lost
