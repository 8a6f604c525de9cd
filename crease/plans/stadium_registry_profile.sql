-- Per-column completeness of the registry.
SELECT 'stadium' AS column_name, count(*) AS rows, count(*) FILTER (WHERE stadium IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(stadium, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE regexp_matches(stadium, '^\s|\s$'))::BIGINT AS padded, count(DISTINCT stadium) AS distinct_values FROM stadiums
UNION ALL
SELECT 'year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE year IS NULL) AS nulls, 0::BIGINT AS blanks, 0::BIGINT AS padded, count(DISTINCT year) AS distinct_values FROM stadiums
UNION ALL
SELECT 'latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE latitude IS NULL) AS nulls, 0::BIGINT AS blanks, 0::BIGINT AS padded, count(DISTINCT latitude) AS distinct_values FROM stadiums
UNION ALL
SELECT 'longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE longitude IS NULL) AS nulls, 0::BIGINT AS blanks, 0::BIGINT AS padded, count(DISTINCT longitude) AS distinct_values FROM stadiums
UNION ALL
SELECT 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(country, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE regexp_matches(country, '^\s|\s$'))::BIGINT AS padded, count(DISTINCT country) AS distinct_values FROM stadiums
UNION ALL
SELECT 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE city IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(city, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE regexp_matches(city, '^\s|\s$'))::BIGINT AS padded, count(DISTINCT city) AS distinct_values FROM stadiums
UNION ALL
SELECT 'capacity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE capacity IS NULL) AS nulls, 0::BIGINT AS blanks, 0::BIGINT AS padded, count(DISTINCT capacity) AS distinct_values FROM stadiums
UNION ALL
SELECT 'pitch_soil_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pitch_soil_type IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(pitch_soil_type, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE regexp_matches(pitch_soil_type, '^\s|\s$'))::BIGINT AS padded, count(DISTINCT pitch_soil_type) AS distinct_values FROM stadiums
UNION ALL
SELECT 'wind_condition' AS column_name, count(*) AS rows, count(*) FILTER (WHERE wind_condition IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(wind_condition, '\s*'))::BIGINT AS blanks, count(*) FILTER (WHERE regexp_matches(wind_condition, '^\s|\s$'))::BIGINT AS padded, count(DISTINCT wind_condition) AS distinct_values FROM stadiums
