-- Balls whose run columns disagree, one row per failing rule.
WITH c AS (
    SELECT match_id, inning, "over", ball, ingested_at, total_runs,
        CASE WHEN extra_runs IS NULL OR wide_runs IS NULL OR bye_runs IS NULL OR legbye_runs IS NULL OR noball_runs IS NULL OR penalty_runs IS NULL THEN 'missing_extras'
             WHEN extra_runs <> wide_runs + bye_runs + legbye_runs + noball_runs + penalty_runs THEN 'extras_mismatch' END AS r1,
        CASE WHEN total_runs IS NULL OR batsman_runs IS NULL OR extra_runs IS NULL THEN 'missing_total'
             WHEN total_runs <> batsman_runs + extra_runs THEN 'total_mismatch' END AS r2
    FROM deliveries
)
SELECT match_id, inning, "over", ball, ingested_at, total_runs, r1 AS reason FROM c WHERE r1 IS NOT NULL
UNION ALL
SELECT match_id, inning, "over", ball, ingested_at, total_runs, r2 FROM c WHERE r2 IS NOT NULL
