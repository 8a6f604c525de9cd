-- Numeric sheet columns with missing values mean-filled.
WITH m AS (SELECT avg(season) s, avg(dl_applied) d, avg(win_by_runs) r, avg(win_by_wickets) w FROM fixtures)
SELECT id, venue, updated_at, coalesce(season, m.s)::DOUBLE AS season, coalesce(dl_applied, m.d)::DOUBLE AS dl_applied,
       coalesce(win_by_runs, m.r)::DOUBLE AS win_by_runs, coalesce(win_by_wickets, m.w)::DOUBLE AS win_by_wickets
FROM fixtures, m
