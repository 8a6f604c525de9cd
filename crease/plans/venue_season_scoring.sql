-- Innings count, mean and maximum score per canonical ground and season.
WITH inn AS (
    SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score
    FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL
    GROUP BY match_id, inning
), first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
), canon AS (SELECT alias, min(canonical) AS canonical FROM venue_aliases GROUP BY alias)
SELECT coalesce(c.canonical, f.venue) AS venue, f.season, count(*) AS innings,
       avg(i.inning_score) AS mean_score, max(i.inning_score) AS max_score
FROM inn i JOIN first_fx f ON f.id = i.match_id LEFT JOIN canon c ON c.alias = f.venue
GROUP BY ALL
