-- Means of the numeric sheet columns.
SELECT avg(season)::DOUBLE AS season, avg(dl_applied)::DOUBLE AS dl_applied, avg(win_by_runs)::DOUBLE AS win_by_runs,
       avg(win_by_wickets)::DOUBLE AS win_by_wickets FROM fixtures
