-- Share of matches per season with usable match-day weather.
WITH first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
), latest AS (
    SELECT match_id, fetched_at, try_cast(body AS JSON) AS j FROM weather_responses WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
)
SELECT f.season, count(DISTINCT f.id) AS matches, count(l.match_id) AS looked_up,
    count(*) FILTER (WHERE json_type(l.j, '$.hourly[0].temp') IN ('DOUBLE','UBIGINT','BIGINT','HUGEINT','INTEGER')) AS usable,
    (count(*) FILTER (WHERE json_type(l.j, '$.hourly[0].temp') IN ('DOUBLE','UBIGINT','BIGINT','HUGEINT','INTEGER')))::DOUBLE / count(DISTINCT f.id) AS usable_share
FROM first_fx f LEFT JOIN latest l ON l.match_id = f.id GROUP BY f.season
