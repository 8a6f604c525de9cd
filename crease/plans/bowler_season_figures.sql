-- Runs conceded, legal balls, wickets and economy per bowler and season.
WITH first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
),
d AS (SELECT dl.*, f.season FROM deliveries dl JOIN first_fx f ON f.id = dl.match_id),
g AS (
    SELECT bowler, season,
        sum(coalesce(batsman_runs, 0) + coalesce(wide_runs, 0) + coalesce(noball_runs, 0))::BIGINT AS conceded,
        count(*) FILTER (WHERE coalesce(wide_runs, 0) = 0 AND coalesce(noball_runs, 0) = 0) AS legal_balls,
        count(*) FILTER (WHERE player_dismissed IS NOT NULL AND dismissal_kind IS DISTINCT FROM 'run out') AS wickets
    FROM d WHERE bowler IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN legal_balls > 0 THEN conceded * 6.0 / legal_balls END::DOUBLE AS economy FROM g
