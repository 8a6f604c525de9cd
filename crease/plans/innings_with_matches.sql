-- Innings scores joined to the first-stored match sheet of their id.
WITH inn AS (
    SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score
    FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL
    GROUP BY match_id, inning
), first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
)
SELECT f.id, i.inning, i.inning_score, f.season, f.date, f.venue, f.team1, f.team2, f.toss_winner,
       f.toss_decision, f.winner, f.city
FROM inn i JOIN first_fx f ON f.id = i.match_id
