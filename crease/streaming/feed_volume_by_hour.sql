-- Balls, matches and runs per UTC arrival hour.
SELECT time_bucket(INTERVAL 1 HOUR, ingested_at AT TIME ZONE 'UTC') AS window_start, count(*) AS balls,
       count(DISTINCT match_id) AS matches, coalesce(sum(total_runs), 0)::BIGINT AS runs
FROM deliveries GROUP BY 1
