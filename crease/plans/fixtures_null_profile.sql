-- Per-column missing, blank and distinct counts.
SELECT 'id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS nulls, 0::BIGINT AS blanks, count(DISTINCT "id") AS distinct_values FROM fixtures
UNION ALL
SELECT 'season' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "season" IS NULL) AS nulls, 0::BIGINT AS blanks, count(DISTINCT "season") AS distinct_values FROM fixtures
UNION ALL
SELECT 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "city" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("city", '\s*'))::BIGINT AS blanks, count(DISTINCT "city") AS distinct_values FROM fixtures
UNION ALL
SELECT 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "date" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("date", '\s*'))::BIGINT AS blanks, count(DISTINCT "date") AS distinct_values FROM fixtures
UNION ALL
SELECT 'team1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "team1" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("team1", '\s*'))::BIGINT AS blanks, count(DISTINCT "team1") AS distinct_values FROM fixtures
UNION ALL
SELECT 'team2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "team2" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("team2", '\s*'))::BIGINT AS blanks, count(DISTINCT "team2") AS distinct_values FROM fixtures
UNION ALL
SELECT 'toss_winner' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "toss_winner" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("toss_winner", '\s*'))::BIGINT AS blanks, count(DISTINCT "toss_winner") AS distinct_values FROM fixtures
UNION ALL
SELECT 'toss_decision' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "toss_decision" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("toss_decision", '\s*'))::BIGINT AS blanks, count(DISTINCT "toss_decision") AS distinct_values FROM fixtures
UNION ALL
SELECT 'result' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "result" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("result", '\s*'))::BIGINT AS blanks, count(DISTINCT "result") AS distinct_values FROM fixtures
UNION ALL
SELECT 'dl_applied' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "dl_applied" IS NULL) AS nulls, 0::BIGINT AS blanks, count(DISTINCT "dl_applied") AS distinct_values FROM fixtures
UNION ALL
SELECT 'winner' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "winner" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("winner", '\s*'))::BIGINT AS blanks, count(DISTINCT "winner") AS distinct_values FROM fixtures
UNION ALL
SELECT 'win_by_runs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "win_by_runs" IS NULL) AS nulls, 0::BIGINT AS blanks, count(DISTINCT "win_by_runs") AS distinct_values FROM fixtures
UNION ALL
SELECT 'win_by_wickets' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "win_by_wickets" IS NULL) AS nulls, 0::BIGINT AS blanks, count(DISTINCT "win_by_wickets") AS distinct_values FROM fixtures
UNION ALL
SELECT 'player_of_match' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "player_of_match" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("player_of_match", '\s*'))::BIGINT AS blanks, count(DISTINCT "player_of_match") AS distinct_values FROM fixtures
UNION ALL
SELECT 'venue' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "venue" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("venue", '\s*'))::BIGINT AS blanks, count(DISTINCT "venue") AS distinct_values FROM fixtures
UNION ALL
SELECT 'umpire1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "umpire1" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("umpire1", '\s*'))::BIGINT AS blanks, count(DISTINCT "umpire1") AS distinct_values FROM fixtures
UNION ALL
SELECT 'umpire2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "umpire2" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("umpire2", '\s*'))::BIGINT AS blanks, count(DISTINCT "umpire2") AS distinct_values FROM fixtures
UNION ALL
SELECT 'umpire3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "umpire3" IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match("umpire3", '\s*'))::BIGINT AS blanks, count(DISTINCT "umpire3") AS distinct_values FROM fixtures
UNION ALL
SELECT 'updated_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "updated_at" IS NULL) AS nulls, 0::BIGINT AS blanks, count(DISTINCT "updated_at") AS distinct_values FROM fixtures
