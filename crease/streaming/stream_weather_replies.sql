-- Current weather per match from its latest successful reply, with failure counts.
WITH ok AS (
    SELECT match_id, fetched_at, try_cast(body AS JSON) AS j FROM weather_responses WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
),
f AS (SELECT match_id, count(*) FILTER (WHERE http_status <> 200) AS failures FROM weather_responses GROUP BY match_id)
SELECT ok.match_id, ok.fetched_at,
    CASE WHEN json_type(j, '$.hourly[0].temp') IN ('DOUBLE','UBIGINT','BIGINT') THEN (j->>'$.hourly[0].temp')::DOUBLE END AS match_temp,
    CASE WHEN json_type(j, '$.hourly[0].humidity') IN ('DOUBLE','UBIGINT','BIGINT') THEN (j->>'$.hourly[0].humidity')::DOUBLE END AS match_humidity,
    CASE WHEN json_type(j, '$.hourly[0].wind_speed') IN ('DOUBLE','UBIGINT','BIGINT') THEN (j->>'$.hourly[0].wind_speed')::DOUBLE END AS match_wind_speed,
    CASE WHEN json_type(j, '$.hourly[0].dew_point') IN ('DOUBLE','UBIGINT','BIGINT') THEN (j->>'$.hourly[0].dew_point')::DOUBLE END AS match_dew_point,
    f.failures
FROM ok JOIN f USING (match_id)
