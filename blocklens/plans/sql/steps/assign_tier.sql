-- A null median is below none of the bounds, and so takes the last tier.
SELECT census_block_group, acs_year, median_hh_income,
       CASE WHEN median_hh_income < 25000 THEN 'Tier 1: Under $25k'
            WHEN median_hh_income < 50000 THEN 'Tier 2: $25k-$50k'
            WHEN median_hh_income < 100000 THEN 'Tier 3: $50k-$100k'
            ELSE 'Tier 4: $100k+' END AS income_tier
FROM collapse_brackets
