WITH lost AS (
    SELECT census_block_group[:5] AS county_code, acs_year, count(*) AS cbg_count,
           sum(insurance_universe)::BIGINT AS lost_population
    FROM (SELECT DISTINCT * FROM uninsured_rate WHERE insurance_universe > 0)
    ANTI JOIN attach_county USING (census_block_group)
    GROUP BY ALL
)
SELECT *,
       county_code IN (SELECT lpad(state_fips, 2, '0') || lpad(county_fips, 3, '0')
                       FROM cbg_fips_codes) AS fixed_by_padding
FROM lost
