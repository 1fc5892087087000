WITH changes AS (
    SELECT a.risk_label AS label_2019, b.risk_label AS label_2020,
           b.adversity_score - a.adversity_score AS change,
           sqrt(pow(a.score_margin, 2) + pow(b.score_margin, 2)) AS margin
    FROM score_margins AS a
    JOIN score_margins AS b USING (census_block_group)
    WHERE a.acs_year = 2019 AND b.acs_year = 2020
)
SELECT label_2019, label_2020, count(*) AS cbg_count,
       count(*) FILTER (change > margin) AS rose,
       count(*) FILTER (change < -margin) AS fell,
       count(*) FILTER (abs(change) <= margin) AS within_margin,
       count(*) FILTER (margin IS NULL) AS margin_unknown
FROM changes
GROUP BY ALL
