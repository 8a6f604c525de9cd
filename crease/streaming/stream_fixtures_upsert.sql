-- Latest issue of each match sheet.
SELECT id, updated_at, season, date, venue, winner, win_by_runs, win_by_wickets, result FROM fixtures
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
