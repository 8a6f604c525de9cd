-- Run margins that disagree with the ball feed's innings totals (latest sheet per match).
WITH latest AS (
    SELECT * FROM fixtures QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
tot AS (
    SELECT match_id, sum(CASE WHEN inning = 1 THEN total_runs END) AS r1, sum(CASE WHEN inning = 2 THEN total_runs END) AS r2
    FROM deliveries GROUP BY match_id
),
chk AS (
    SELECT l.id, l.win_by_runs, coalesce(t.r1, 0)::BIGINT AS inning1_runs, coalesce(t.r2, 0)::BIGINT AS inning2_runs
    FROM latest l LEFT JOIN tot t ON t.match_id = l.id
    WHERE l.result = 'normal' AND l.winner IS NOT NULL AND l.win_by_runs > 0
)
SELECT * FROM chk WHERE inning1_runs - inning2_runs <> win_by_runs
