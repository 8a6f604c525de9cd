-- Dated matches whose ground and year have no registry row.
WITH first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
), canon AS (SELECT alias, min(canonical) AS canonical FROM venue_aliases GROUP BY alias),
m AS (
    SELECT f.id, coalesce(c.canonical, f.venue) AS venue, year(coalesce(
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{2}') THEN try_strptime('20' || right(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 2) || '-' || substr(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 4, 2) || '-' || left(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 2), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END
    )::DATE)::INTEGER AS year
    FROM first_fx f LEFT JOIN canon c ON c.alias = f.venue
)
SELECT id, venue, year,
    CASE WHEN venue IN (SELECT stadium FROM stadiums) THEN 'missing_year' ELSE 'unknown_ground' END AS reason
FROM m
WHERE venue IS NOT NULL AND year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stadiums s WHERE s.stadium = m.venue AND s.year = m.year)
