-- Issues found in the alias map.
WITH m AS (SELECT alias, canonical FROM venue_aliases)
SELECT alias, canonical, 'identity' AS issue FROM m WHERE alias = canonical
UNION ALL
SELECT alias, canonical, 'chained' FROM m a WHERE EXISTS (SELECT 1 FROM m b WHERE b.alias = a.canonical AND b.canonical <> a.canonical)
UNION ALL
SELECT alias, canonical, 'white_space' FROM m
WHERE regexp_matches(alias, '^\s|\s$') OR regexp_matches(canonical, '^\s|\s$') OR contains(alias, '  ') OR contains(canonical, '  ')
UNION ALL
SELECT alias, canonical, 'unknown_canonical' FROM m WHERE canonical NOT IN (SELECT stadium FROM stadiums WHERE stadium IS NOT NULL)
