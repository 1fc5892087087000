WITH listed AS (
    SELECT DISTINCT census_block_group, acs_year,
           [b19001e2, b19001e3, b19001e4, b19001e5, b19001e6, b19001e7, b19001e8, b19001e9,
            b19001e10, b19001e11, b19001e12, b19001e13, b19001e14, b19001e15, b19001e16,
            b19001e17] AS brackets
    FROM filter_universe
), cells AS (
    SELECT census_block_group[:5] AS county_code, acs_year, unnest(range(2, 18)) AS cell_no,
           1000 * unnest([0, 10, 15, 20, 25, 30, 35, 40, 45, 50, 60, 75, 100, 125, 150, 200])
               AS low,
           greatest(unnest(brackets), 0) AS n
    FROM listed
), pooled AS (
    SELECT county_code, acs_year, cell_no, low, sum(n) AS inside,
           lead(low, 1, low) OVER (county ORDER BY low) - low AS width,
           sum(inside) OVER (county ORDER BY low) - inside AS below,
           sum(inside) OVER county AS households
    FROM cells
    GROUP BY county_code, acs_year, cell_no, low
    WINDOW county AS (PARTITION BY county_code, acs_year)
)
SELECT county_code, acs_year, households::BIGINT AS households, cell_no::INTEGER AS median_bracket,
       low + round(width * (households / 2 - below) / inside)::BIGINT AS median_income
FROM pooled
WHERE households > 0 AND below + inside >= households / 2
QUALIFY row_number() OVER (PARTITION BY county_code, acs_year ORDER BY cell_no) = 1
