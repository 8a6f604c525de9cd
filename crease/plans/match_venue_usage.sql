-- Per match: rest days of its ground and number within the season there.
WITH first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
), canon AS (SELECT alias, min(canonical) AS canonical FROM venue_aliases GROUP BY alias),
m AS (
    SELECT f.id, coalesce(c.canonical, f.venue) AS venue, f.season, coalesce(
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{2}') THEN try_strptime('20' || right(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 2) || '-' || substr(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 4, 2) || '-' || left(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 2), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END
    )::DATE AS match_date
    FROM first_fx f LEFT JOIN canon c ON c.alias = f.venue
),
d AS (
    SELECT id,
        datediff('day', lag(match_date) OVER (PARTITION BY venue ORDER BY match_date, id), match_date)::INTEGER AS days_since_last,
        CASE WHEN season IS NOT NULL THEN row_number() OVER (PARTITION BY venue, season ORDER BY match_date, id) END::INTEGER AS match_in_season
    FROM m WHERE venue IS NOT NULL AND match_date IS NOT NULL
)
SELECT m.id, m.venue, m.season, m.match_date, d.days_since_last, d.match_in_season FROM m LEFT JOIN d ON d.id = m.id
