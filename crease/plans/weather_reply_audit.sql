-- Every stored reply classified.
WITH r AS (SELECT *, try_cast(body AS JSON) AS j FROM weather_responses),
k AS (
    SELECT match_id, fetched_at, http_status,
        CASE WHEN http_status <> 200 THEN 'failed'
             WHEN body IS NULL THEN 'no_body'
             WHEN j IS NULL THEN 'not_json'
             WHEN json_type(j, '$.hourly') IS NULL THEN 'error_object'
             WHEN json_type(j, '$.hourly') = 'NULL' OR (json_type(j, '$.hourly') = 'ARRAY' AND json_array_length(j, '$.hourly') = 0) THEN 'empty_hourly'
             ELSE 'ok' END AS kind, j
    FROM r
)
SELECT match_id, fetched_at, http_status, kind,
    CASE WHEN kind = 'ok' AND json_type(j, '$.hourly') = 'ARRAY' THEN json_array_length(j, '$.hourly') END::INTEGER AS hours
FROM k
