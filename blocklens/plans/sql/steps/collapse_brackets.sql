-- list_sum skips nulls, and is null only if all its cells are.
SELECT census_block_group, acs_year, b19013e1 AS median_hh_income, b19001e1 AS hh_total,
       ifnull(list_sum([b19001e2, b19001e3, b19001e4, b19001e5]), 0)::BIGINT AS hh_under_25k,
       ifnull(list_sum([b19001e6, b19001e7, b19001e8, b19001e9, b19001e10]), 0)::BIGINT
           AS hh_25k_to_50k,
       ifnull(list_sum([b19001e11, b19001e12, b19001e13]), 0)::BIGINT AS hh_50k_to_100k,
       ifnull(list_sum([b19001e14, b19001e15, b19001e16, b19001e17]), 0)::BIGINT AS hh_over_100k
FROM stack_vintages
