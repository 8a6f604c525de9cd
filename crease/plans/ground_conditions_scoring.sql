-- Mean innings score by pitch soil and wind condition.
WITH inn AS (
    SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score
    FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL
    GROUP BY match_id, inning
), first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
), canon AS (SELECT alias, min(canonical) AS canonical FROM venue_aliases GROUP BY alias),
ig AS (
    SELECT f.id, i.inning, i.inning_score, coalesce(c.canonical, f.venue) AS venue, year(coalesce(
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{2}') THEN try_strptime('20' || right(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 2) || '-' || substr(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 4, 2) || '-' || left(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), 2), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(f.date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END
    )::DATE)::INTEGER AS year
    FROM inn i JOIN first_fx f ON f.id = i.match_id LEFT JOIN canon c ON c.alias = f.venue
)
SELECT s.pitch_soil_type, s.wind_condition, count(*) AS innings, avg(ig.inning_score) AS mean_score
FROM ig LEFT JOIN stadiums s ON s.stadium IS NOT DISTINCT FROM ig.venue AND s.year IS NOT DISTINCT FROM ig.year
GROUP BY ALL
