-- Innings per ten-run bucket and innings number.
WITH inn AS (
    SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score
    FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL
    GROUP BY match_id, inning
)
SELECT inning, (floor(inning_score / 10) * 10)::BIGINT AS bucket, count(*) AS innings
FROM inn GROUP BY ALL
