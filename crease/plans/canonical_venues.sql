-- Venue as typed and its canonical name.
WITH canon AS (SELECT alias, min(canonical) AS canonical FROM venue_aliases GROUP BY alias)
SELECT f.id, f.venue AS venue_raw, coalesce(c.canonical, f.venue) AS venue FROM fixtures f LEFT JOIN canon c ON c.alias = f.venue
