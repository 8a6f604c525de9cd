-- Innings venue usage: days since the venue's previous innings row and running count per season and venue.
WITH inn AS (
    SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score
    FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL
    GROUP BY match_id, inning
), first_fx AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
), canon AS (SELECT alias, min(canonical) AS canonical FROM venue_aliases GROUP BY alias),
base AS (
    SELECT f.id, i.inning, coalesce(c.canonical, f.venue) AS venue, f.season, coalesce(
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{2}') THEN try_strptime('20' || right(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 2) || '-' || substr(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 4, 2) || '-' || left(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 2), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END
    )::DATE AS match_date, i.inning_score, f.pos
    FROM inn i JOIN first_fx f ON f.id = i.match_id LEFT JOIN canon c ON c.alias = f.venue
)
SELECT id, inning, venue, season, match_date, inning_score,
    CASE WHEN venue IS NULL OR match_date IS NULL THEN 365
         ELSE coalesce(datediff('day', lag(match_date) OVER (PARTITION BY venue ORDER BY match_date NULLS LAST, id, inning), match_date), 365)
    END::INTEGER AS days_since_last,
    CASE WHEN venue IS NULL OR season IS NULL THEN NULL
         ELSE row_number() OVER (PARTITION BY season, venue ORDER BY match_date NULLS LAST, id, inning)
    END::INTEGER AS matches_this_season
FROM base
