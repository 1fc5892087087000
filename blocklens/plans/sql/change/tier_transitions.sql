SELECT ifnull(a.income_tier, 'Absent') AS tier_2019, ifnull(b.income_tier, 'Absent') AS tier_2020,
       count(*) AS cbg_count,
       round(1000 * cbg_count / sum(cbg_count) OVER (PARTITION BY a.income_tier)) / 10 AS share_pct,
       round(avg(round(100 * (b.adversity_score - a.adversity_score))))::BIGINT / 100
           AS avg_score_change
FROM (SELECT DISTINCT * FROM scored_fact WHERE acs_year = 2019) AS a
FULL JOIN (SELECT DISTINCT * FROM scored_fact WHERE acs_year = 2020) AS b USING (census_block_group)
GROUP BY a.income_tier, b.income_tier
