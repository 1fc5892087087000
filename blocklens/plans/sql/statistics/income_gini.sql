WITH listed AS (
    SELECT DISTINCT census_block_group, acs_year,
           [b19001e2, b19001e3, b19001e4, b19001e5, b19001e6, b19001e7, b19001e8, b19001e9,
            b19001e10, b19001e11, b19001e12, b19001e13, b19001e14, b19001e15, b19001e16,
            b19001e17] AS brackets
    FROM filter_universe
), cells AS (
    SELECT census_block_group, acs_year, greatest(unnest(brackets), 0) AS n,
           unnest([5, 12.5, 17.5, 22.5, 27.5, 32.5, 37.5, 42.5, 47.5, 55, 67.5, 87.5, 112.5, 137.5,
                   175, 250])::DOUBLE AS income
    FROM listed
)
SELECT census_block_group, acs_year, (sum(a.n) // 16)::BIGINT AS households,
       sum(abs(a.income - b.income) * a.n * b.n) / nullif(2 * sum(b.income * a.n * b.n), 0) AS gini
FROM cells AS a
JOIN cells AS b USING (census_block_group, acs_year)
GROUP BY ALL
