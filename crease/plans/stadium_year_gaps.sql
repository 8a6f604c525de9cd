-- Years missing inside each ground's registry history.
WITH s AS (SELECT DISTINCT stadium, year FROM stadiums WHERE year IS NOT NULL),
span AS (SELECT stadium, min(year) AS first_year, max(year) AS last_year FROM s GROUP BY stadium),
y AS (SELECT stadium, first_year, last_year, unnest(range(first_year + 1, last_year)) AS missing_year FROM span)
SELECT stadium, missing_year::INTEGER AS missing_year, first_year, last_year FROM y
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.stadium = y.stadium AND s.year = y.missing_year)
