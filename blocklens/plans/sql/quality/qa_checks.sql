WITH checks(check_name, observed, expected) AS (
    SELECT 'income_rows', count(*), NULL::BIGINT FROM income_brackets
    UNION ALL SELECT 'tier_year_groups', count(*), 8 FROM tier_distribution
    UNION ALL SELECT 'null_median_income', null_median_income, 0 FROM null_count
    UNION ALL SELECT 'state_count', state_count, 52 FROM distinct_count
    UNION ALL SELECT 'fact_rows', count(*), NULL FROM scored_fact
    UNION ALL
    SELECT 'fact_repeated_rows', count(*) - count(DISTINCT (census_block_group, acs_year)), 0
    FROM scored_fact
    UNION ALL
    SELECT 'summary_cbg_total', ifnull(sum(cbg_count), 0)::BIGINT, (SELECT * FROM row_count)
    FROM national_summary
)
SELECT *, observed = expected AS passed FROM checks
