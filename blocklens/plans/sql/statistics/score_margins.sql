-- A row has only its own subject's cells; those of the other subjects are null.
WITH all_rows AS (
    SELECT 2019 AS acs_year, 1 AS component, * FROM cbg_b23_2019 UNION ALL BY NAME
    SELECT 2020 AS acs_year, 1 AS component, * FROM cbg_b23_2020 UNION ALL BY NAME
    SELECT 2019 AS acs_year, 2 AS component, * FROM cbg_b25_2019 UNION ALL BY NAME
    SELECT 2020 AS acs_year, 2 AS component, * FROM cbg_b25_2020 UNION ALL BY NAME
    SELECT 2019 AS acs_year, 3 AS component, * FROM cbg_b27_2019 UNION ALL BY NAME
    SELECT 2020 AS acs_year, 3 AS component, * FROM cbg_b27_2020
), components AS (
    SELECT DISTINCT census_block_group, acs_year, component,
           nullif(coalesce(b23025e2, b25070e1, b27010e1), 0) AS whole,
           ifnull(list_sum([b23025e5, b25070e9, b25070e10, b27010e17, b27010e33]), 0) AS part,
           coalesce(b23025m2, b25070m1, b27010m1) AS m0,
           coalesce(b23025m5, b25070m9, b27010m17) AS m1,
           [0, b25070m10, b27010m33][component] AS m2,
           pow(m1, 2) + pow(m2, 2) AS of_part,
           pow(part / whole, 2) * pow(m0, 2) AS of_whole,
           CASE WHEN least(m0, m1, m2) < 0 THEN NULL
                WHEN of_part >= of_whole THEN of_part - of_whole
                ELSE of_part + of_whole END * pow([110, 41.25, 68][component] / whole, 2) AS squared
    FROM all_rows
), used AS (
    SELECT *,
           if([unemployment_rate_pct, rent_burden_rate_pct, uninsured_rate_pct][component] IS NULL,
              0, squared) AS term
    FROM (SELECT DISTINCT * FROM scored_fact)
    JOIN components USING (census_block_group, acs_year)
)
SELECT census_block_group, acs_year, adversity_score, risk_label,
       if(count(term) = 3, sqrt(sum(term)), NULL) AS score_margin,
       abs(adversity_score - 50) > score_margin AS label_is_firm
FROM used
GROUP BY census_block_group, acs_year, adversity_score, risk_label
