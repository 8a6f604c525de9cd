-- Mean score of the last five innings of both sides before each match day.
WITH balls AS (
    SELECT * FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL
), inn AS (
    SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score FROM balls GROUP BY ALL
), bat AS (
    SELECT match_id, inning, batting_team FROM balls WHERE batting_team IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY match_id, inning ORDER BY count(*) DESC, batting_team) = 1
), bowl AS (
    SELECT match_id, inning, bowling_team FROM balls WHERE bowling_team IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY match_id, inning ORDER BY count(*) DESC, bowling_team) = 1
), sheets AS (
    SELECT id, coalesce(
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{2}') THEN try_strptime('20' || right(regexp_replace(date, '^\s+|\s+$', '', 'g'), 2) || '-' || substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 4, 2) || '-' || left(regexp_replace(date, '^\s+|\s+$', '', 'g'), 2), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END
    )::DATE AS match_date
    FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) = 1
), innings AS (
    SELECT id, inning, match_date, batting_team, bowling_team, inning_score
    FROM inn JOIN sheets ON id = match_id
    LEFT JOIN bat USING (match_id, inning) LEFT JOIN bowl USING (match_id, inning)
), batted AS (
    SELECT i.id, i.inning, e.inning_score AS score
    FROM innings i JOIN innings e ON e.batting_team = i.batting_team AND e.match_date < i.match_date AND e.inning IN (1, 2)
    QUALIFY row_number() OVER (PARTITION BY i.id, i.inning ORDER BY e.match_date DESC, e.id DESC, e.inning DESC) <= 5
), bowled AS (
    SELECT i.id, i.inning, e.inning_score AS score
    FROM innings i JOIN innings e ON e.bowling_team = i.bowling_team AND e.match_date < i.match_date AND e.inning IN (1, 2)
    QUALIFY row_number() OVER (PARTITION BY i.id, i.inning ORDER BY e.match_date DESC, e.id DESC, e.inning DESC) <= 5
)
SELECT i.*, a.form AS batting_form, b.form AS bowling_form
FROM innings i
LEFT JOIN (SELECT id, inning, avg(score) AS form FROM batted GROUP BY ALL) a USING (id, inning)
LEFT JOIN (SELECT id, inning, avg(score) AS form FROM bowled GROUP BY ALL) b USING (id, inning)
