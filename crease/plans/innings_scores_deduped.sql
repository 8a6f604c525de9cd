-- Innings scores and ball counts after collapsing resent balls.
WITH balls AS (
    SELECT DISTINCT match_id, inning, batting_team, bowling_team, "over", ball, batsman, non_striker, bowler,
           is_super_over, wide_runs, bye_runs, legbye_runs, noball_runs, penalty_runs, batsman_runs, extra_runs,
           total_runs, player_dismissed, dismissal_kind, fielder
    FROM deliveries
)
SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score, count(*) AS balls
FROM balls WHERE match_id IS NOT NULL AND inning IS NOT NULL
GROUP BY match_id, inning
