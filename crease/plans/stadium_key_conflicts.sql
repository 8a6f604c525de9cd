-- Registry keys with more than one distinct row, and the columns that differ.
WITH d AS (SELECT DISTINCT * FROM stadiums),
v AS (SELECT stadium, year, count(*) AS versions FROM d GROUP BY ALL),
g AS (
    SELECT stadium, year, count(*) AS rows,
        list_filter([
        CASE WHEN count(DISTINCT latitude) > 1 OR (count(latitude) > 0 AND count(latitude) < count(*)) THEN 'latitude' END,
        CASE WHEN count(DISTINCT longitude) > 1 OR (count(longitude) > 0 AND count(longitude) < count(*)) THEN 'longitude' END,
        CASE WHEN count(DISTINCT country) > 1 OR (count(country) > 0 AND count(country) < count(*)) THEN 'country' END,
        CASE WHEN count(DISTINCT city) > 1 OR (count(city) > 0 AND count(city) < count(*)) THEN 'city' END,
        CASE WHEN count(DISTINCT capacity) > 1 OR (count(capacity) > 0 AND count(capacity) < count(*)) THEN 'capacity' END,
        CASE WHEN count(DISTINCT pitch_soil_type) > 1 OR (count(pitch_soil_type) > 0 AND count(pitch_soil_type) < count(*)) THEN 'pitch_soil_type' END,
        CASE WHEN count(DISTINCT wind_condition) > 1 OR (count(wind_condition) > 0 AND count(wind_condition) < count(*)) THEN 'wind_condition' END
        ], lambda x: x IS NOT NULL) AS changed
    FROM stadiums GROUP BY ALL
)
SELECT g.stadium, g.year, g.rows, v.versions, g.changed
FROM g JOIN v ON g.stadium IS NOT DISTINCT FROM v.stadium AND g.year IS NOT DISTINCT FROM v.year
WHERE v.versions > 1
