-- Runs, balls faced and dismissals per batsman and season.
WITH first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
),
d AS (SELECT dl.*, f.season FROM deliveries dl JOIN first_fx f ON f.id = dl.match_id)
SELECT batsman, season, coalesce(sum(batsman_runs), 0)::BIGINT AS runs,
       count(*) FILTER (WHERE coalesce(wide_runs, 0) = 0) AS balls_faced,
       count(*) FILTER (WHERE player_dismissed = batsman) AS dismissals
FROM d WHERE batsman IS NOT NULL GROUP BY ALL
