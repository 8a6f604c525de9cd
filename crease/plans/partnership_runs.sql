-- Runs and balls per batting partnership (unordered pair of batters) and innings.
WITH balls AS (
    SELECT match_id, inning, batting_team, bowling_team, "over", ball, batsman, non_striker, bowler, is_super_over,
           wide_runs, bye_runs, legbye_runs, noball_runs, penalty_runs, batsman_runs, extra_runs, total_runs,
           player_dismissed, dismissal_kind, fielder
    FROM deliveries
    GROUP BY ALL
)
SELECT match_id, inning, least(batsman, non_striker) AS batter_a, greatest(batsman, non_striker) AS batter_b,
       sum(coalesce(total_runs, 0))::BIGINT AS runs, count(*) AS balls
FROM balls
WHERE match_id IS NOT NULL AND inning IS NOT NULL AND batsman IS NOT NULL AND non_striker IS NOT NULL
GROUP BY ALL
