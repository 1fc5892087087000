-- By brute force: measure the pairs, then pass each key along the links to all larger keys.
WITH RECURSIVE points AS (
    SELECT DISTINCT census_block_group AS id, acs_year, hh_total,
           radians(latitude) AS lat, radians(longitude) AS lon
    FROM scored_fact
    WHERE risk_label = 'High Risk' AND abs(latitude) <= 90 AND abs(longitude) <= 180
), links AS (
    SELECT a.id, acs_year, b.id AS other
    FROM points AS a
    JOIN points AS b USING (acs_year)
    WHERE pow(sin((a.lat - b.lat) / 2), 2)
          + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2) <= pow(sin(10 / 6371 / 2), 2)
), reached(id, acs_year, origin) AS (
    SELECT id, acs_year, id FROM points
    UNION
    SELECT other, acs_year, origin FROM reached JOIN links USING (id, acs_year) WHERE origin < other
)
SELECT id AS census_block_group, acs_year, region_id, count(*) OVER region AS region_size,
       (sum(hh_total) OVER region)::BIGINT AS region_households
FROM points
NATURAL JOIN (SELECT id, acs_year, min(origin) AS region_id FROM reached GROUP BY ALL)
WINDOW region AS (PARTITION BY acs_year, region_id)
