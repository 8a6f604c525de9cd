-- Runs, balls, wickets and matches per batting side and season.
WITH first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
),
d AS (SELECT dl.*, f.season FROM deliveries dl JOIN first_fx f ON f.id = dl.match_id)
SELECT batting_team, season, coalesce(sum(total_runs), 0)::BIGINT AS runs, count(*) AS balls,
       count(player_dismissed) AS wickets, count(DISTINCT match_id) AS matches
FROM d GROUP BY ALL
