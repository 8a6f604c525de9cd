-- One row per ball, resends (equal but for ingested_at) collapsed to the earliest arrival.
SELECT match_id, inning, batting_team, bowling_team, "over", ball, batsman, non_striker, bowler, is_super_over,
       wide_runs, bye_runs, legbye_runs, noball_runs, penalty_runs, batsman_runs, extra_runs, total_runs,
       player_dismissed, dismissal_kind, fielder, min(ingested_at) AS ingested_at
FROM deliveries
GROUP BY ALL
