-- Tidied registry: trimmed, canonical names, dated, one consistent row per key.
WITH canon AS (SELECT alias, min(canonical) AS canonical FROM venue_aliases GROUP BY alias),
t AS (SELECT regexp_replace(stadium, '^\s+|\s+$', '', 'g') AS s, * EXCLUDE (stadium) FROM stadiums),
c AS (SELECT DISTINCT coalesce(canon.canonical, t.s) AS stadium, t.year, t.latitude, t.longitude, t.country, t.city, t.capacity, t.pitch_soil_type, t.wind_condition
      FROM t LEFT JOIN canon ON canon.alias = t.s WHERE t.year IS NOT NULL)
SELECT * FROM c WHERE (stadium, year) IN (SELECT (stadium, year) FROM c GROUP BY ALL HAVING count(*) = 1)
