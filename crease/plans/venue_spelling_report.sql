-- Venue spellings, canonical names, registry presence and near-miss flags.
WITH canon AS (SELECT alias, min(canonical) AS canonical FROM venue_aliases GROUP BY alias),
sp AS (SELECT venue, count(*) AS rows, count(DISTINCT id) AS matches FROM fixtures WHERE venue IS NOT NULL GROUP BY venue),
names AS (SELECT DISTINCT stadium FROM stadiums WHERE stadium IS NOT NULL),
x AS (
    SELECT sp.venue, coalesce(c.canonical, sp.venue) AS canonical, sp.rows, sp.matches
    FROM sp LEFT JOIN canon c ON c.alias = sp.venue
)
SELECT venue, canonical, rows, matches,
    canonical IN (SELECT stadium FROM names) AS in_registry,
    (venue <> canonical AND lower(regexp_replace(venue, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(canonical, '^\s+|\s+$', '', 'g')))
    OR (canonical NOT IN (SELECT stadium FROM names)
        AND lower(regexp_replace(venue, '^\s+|\s+$', '', 'g')) IN (SELECT lower(regexp_replace(stadium, '^\s+|\s+$', '', 'g')) FROM names)) AS suspect
FROM x
