WITH placed AS (
    SELECT census_block_group, acs_year, income_tier, adversity_score,
           rank() OVER (nation ORDER BY adversity_score DESC) AS national_rank,
           round(10000 * count(*) OVER (nation ORDER BY adversity_score) / count(*) OVER nation)
               / 100 AS national_percentile,
           round(10000 * count(*) OVER (tier ORDER BY adversity_score) / count(*) OVER tier)
               / 100 AS tier_percentile,
           round(avg(round(10 * adversity_score)) OVER county) / 10 AS county_avg_score
    FROM (SELECT DISTINCT * FROM scored_fact)
    WINDOW nation AS (PARTITION BY acs_year),
           tier AS (PARTITION BY acs_year, income_tier),
           county AS (PARTITION BY acs_year, census_block_group[:5])
)
SELECT *, round(10 * (adversity_score - county_avg_score))::BIGINT / 10 AS county_gap FROM placed
