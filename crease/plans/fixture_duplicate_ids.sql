-- Ids on several sheet rows and what differs between them.
WITH d AS (SELECT DISTINCT * FROM fixtures)
SELECT f.id, count(*) AS copies, (SELECT count(*) FROM d WHERE d.id = f.id) AS versions,
    min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
    list_filter([
        CASE WHEN count(DISTINCT city) > 1 OR (count(city) > 0 AND count(city) < count(*)) THEN 'city' END,
        CASE WHEN count(DISTINCT date) > 1 OR (count(date) > 0 AND count(date) < count(*)) THEN 'date' END,
        CASE WHEN count(DISTINCT dl_applied) > 1 OR (count(dl_applied) > 0 AND count(dl_applied) < count(*)) THEN 'dl_applied' END,
        CASE WHEN count(DISTINCT player_of_match) > 1 OR (count(player_of_match) > 0 AND count(player_of_match) < count(*)) THEN 'player_of_match' END,
        CASE WHEN count(DISTINCT result) > 1 OR (count(result) > 0 AND count(result) < count(*)) THEN 'result' END,
        CASE WHEN count(DISTINCT season) > 1 OR (count(season) > 0 AND count(season) < count(*)) THEN 'season' END,
        CASE WHEN count(DISTINCT team1) > 1 OR (count(team1) > 0 AND count(team1) < count(*)) THEN 'team1' END,
        CASE WHEN count(DISTINCT team2) > 1 OR (count(team2) > 0 AND count(team2) < count(*)) THEN 'team2' END,
        CASE WHEN count(DISTINCT toss_decision) > 1 OR (count(toss_decision) > 0 AND count(toss_decision) < count(*)) THEN 'toss_decision' END,
        CASE WHEN count(DISTINCT toss_winner) > 1 OR (count(toss_winner) > 0 AND count(toss_winner) < count(*)) THEN 'toss_winner' END,
        CASE WHEN count(DISTINCT umpire1) > 1 OR (count(umpire1) > 0 AND count(umpire1) < count(*)) THEN 'umpire1' END,
        CASE WHEN count(DISTINCT umpire2) > 1 OR (count(umpire2) > 0 AND count(umpire2) < count(*)) THEN 'umpire2' END,
        CASE WHEN count(DISTINCT umpire3) > 1 OR (count(umpire3) > 0 AND count(umpire3) < count(*)) THEN 'umpire3' END,
        CASE WHEN count(DISTINCT updated_at) > 1 OR (count(updated_at) > 0 AND count(updated_at) < count(*)) THEN 'updated_at' END,
        CASE WHEN count(DISTINCT venue) > 1 OR (count(venue) > 0 AND count(venue) < count(*)) THEN 'venue' END,
        CASE WHEN count(DISTINCT win_by_runs) > 1 OR (count(win_by_runs) > 0 AND count(win_by_runs) < count(*)) THEN 'win_by_runs' END,
        CASE WHEN count(DISTINCT win_by_wickets) > 1 OR (count(win_by_wickets) > 0 AND count(win_by_wickets) < count(*)) THEN 'win_by_wickets' END,
        CASE WHEN count(DISTINCT winner) > 1 OR (count(winner) > 0 AND count(winner) < count(*)) THEN 'winner' END
    ], lambda x: x IS NOT NULL) AS changed
FROM fixtures f GROUP BY f.id HAVING count(*) > 1
