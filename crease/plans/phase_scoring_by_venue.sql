-- Runs, legal balls, wickets and run rate per canonical ground, season and scoring phase.
WITH balls AS (
    SELECT match_id, inning, batting_team, bowling_team, "over", ball, batsman, non_striker, bowler, is_super_over,
           wide_runs, bye_runs, legbye_runs, noball_runs, penalty_runs, batsman_runs, extra_runs, total_runs,
           player_dismissed, dismissal_kind, fielder
    FROM deliveries
    GROUP BY ALL
), first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
), canon AS (SELECT alias, min(canonical) AS canonical FROM venue_aliases GROUP BY alias),
phased AS (
    SELECT b.*, CASE WHEN "over" BETWEEN 1 AND 6 THEN 'powerplay'
                     WHEN "over" BETWEEN 7 AND 15 THEN 'middle'
                     ELSE 'death' END AS phase
    FROM balls b
    WHERE inning IN (1, 2) AND coalesce(is_super_over, 0) <> 1 AND "over" BETWEEN 1 AND 20
), per_match AS (
    SELECT match_id, phase,
           sum(coalesce(total_runs, 0)) AS runs,
           count(*) AS balls,
           count(*) FILTER (WHERE coalesce(wide_runs, 0) = 0 AND coalesce(noball_runs, 0) = 0) AS legal_balls,
           count(player_dismissed) AS wickets
    FROM phased GROUP BY ALL
), g AS (
    SELECT coalesce(c.canonical, f.venue) AS venue, f.season, p.phase,
           count(*) AS matches, sum(p.balls)::BIGINT AS balls, sum(p.legal_balls)::BIGINT AS legal_balls,
           sum(p.runs)::BIGINT AS runs, sum(p.wickets)::BIGINT AS wickets
    FROM per_match p JOIN first_fx f ON f.id = p.match_id LEFT JOIN canon c ON c.alias = f.venue
    GROUP BY ALL
)
SELECT *, CASE WHEN legal_balls > 0 THEN runs * 6.0 / legal_balls END::DOUBLE AS run_rate FROM g
