-- Missing values and fill values of the innings weather features.
WITH inn AS (
    SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score
    FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL
    GROUP BY match_id, inning
), first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
),
latest AS (
    SELECT match_id, try_cast(body AS JSON) AS j FROM weather_responses WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
r AS (
    SELECT f.id, i.inning, i.inning_score, f.season::DOUBLE AS season,
        CASE WHEN json_type(l.j, '$.hourly[0].temp') IN ('DOUBLE','UBIGINT','BIGINT') THEN (l.j->>'$.hourly[0].temp')::DOUBLE END AS match_temp,
        CASE WHEN json_type(l.j, '$.hourly[0].humidity') IN ('DOUBLE','UBIGINT','BIGINT') THEN (l.j->>'$.hourly[0].humidity')::DOUBLE END AS match_humidity,
        CASE WHEN json_type(l.j, '$.hourly[0].wind_speed') IN ('DOUBLE','UBIGINT','BIGINT') THEN (l.j->>'$.hourly[0].wind_speed')::DOUBLE END AS match_wind_speed,
        CASE WHEN json_type(l.j, '$.hourly[0].dew_point') IN ('DOUBLE','UBIGINT','BIGINT') THEN (l.j->>'$.hourly[0].dew_point')::DOUBLE END AS match_dew_point
    FROM inn i JOIN first_fx f ON f.id = i.match_id LEFT JOIN latest l ON l.match_id = f.id
)
SELECT 'season' AS column_name, count(*) AS innings, count(*) FILTER (WHERE season IS NULL) AS missing, avg(season) AS fill_value FROM r
UNION ALL
SELECT 'match_temp' AS column_name, count(*) AS innings, count(*) FILTER (WHERE match_temp IS NULL) AS missing, avg(match_temp) AS fill_value FROM r
UNION ALL
SELECT 'match_humidity' AS column_name, count(*) AS innings, count(*) FILTER (WHERE match_humidity IS NULL) AS missing, avg(match_humidity) AS fill_value FROM r
UNION ALL
SELECT 'match_wind_speed' AS column_name, count(*) AS innings, count(*) FILTER (WHERE match_wind_speed IS NULL) AS missing, avg(match_wind_speed) AS fill_value FROM r
UNION ALL
SELECT 'match_dew_point' AS column_name, count(*) AS innings, count(*) FILTER (WHERE match_dew_point IS NULL) AS missing, avg(match_dew_point) AS fill_value FROM r
