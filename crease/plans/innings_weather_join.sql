-- Innings with their match's weather values.
WITH inn AS (
    SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score
    FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL
    GROUP BY match_id, inning
), latest AS (
    SELECT match_id, fetched_at, try_cast(body AS JSON) AS j FROM weather_responses WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
wm AS (
    SELECT match_id, fetched_at,
        CASE WHEN json_type(j, '$.hourly[0].temp') IN ('DOUBLE','UBIGINT','BIGINT','HUGEINT','INTEGER') THEN (j->>'$.hourly[0].temp')::DOUBLE END AS match_temp,
        CASE WHEN json_type(j, '$.hourly[0].humidity') IN ('DOUBLE','UBIGINT','BIGINT','HUGEINT','INTEGER') THEN (j->>'$.hourly[0].humidity')::DOUBLE END AS match_humidity,
        CASE WHEN json_type(j, '$.hourly[0].wind_speed') IN ('DOUBLE','UBIGINT','BIGINT','HUGEINT','INTEGER') THEN (j->>'$.hourly[0].wind_speed')::DOUBLE END AS match_wind_speed,
        CASE WHEN json_type(j, '$.hourly[0].dew_point') IN ('DOUBLE','UBIGINT','BIGINT','HUGEINT','INTEGER') THEN (j->>'$.hourly[0].dew_point')::DOUBLE END AS match_dew_point
    FROM latest
)
SELECT i.match_id AS id, i.inning, i.inning_score, wm.match_temp, wm.match_humidity, wm.match_wind_speed, wm.match_dew_point
FROM inn i LEFT JOIN wm ON wm.match_id = i.match_id
WHERE i.match_id IN (SELECT id FROM fixtures)
