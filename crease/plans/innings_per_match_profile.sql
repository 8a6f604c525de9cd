-- Matches per number of recorded innings.
WITH ids AS (SELECT DISTINCT id FROM fixtures),
n AS (SELECT match_id, count(DISTINCT inning) AS n FROM deliveries WHERE inning IS NOT NULL GROUP BY match_id),
per AS (SELECT ids.id, coalesce(n.n, 0)::INTEGER AS innings_count FROM ids LEFT JOIN n ON n.match_id = ids.id)
SELECT innings_count, count(*) AS matches FROM per GROUP BY innings_count
