-- Balls whose match id has no sheet.
SELECT match_id, inning, "over", ball, total_runs, ingested_at FROM deliveries
WHERE match_id IS NULL OR match_id NOT IN (SELECT id FROM fixtures)
