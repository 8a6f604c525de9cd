-- Runs per innings over every ball with non-null keys; all-null innings score 0.
WITH inn AS (
    SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score
    FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL
    GROUP BY match_id, inning
)
SELECT * FROM inn
