-- Final running innings totals over every ball.
SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score, count(*) AS balls, max(ingested_at) AS last_ingested_at
FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL GROUP BY match_id, inning
