-- Late-arriving balls per dated match.
WITH first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
),
m AS (SELECT id, coalesce(
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}-\d{2}-\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{2}') THEN try_strptime('20' || right(regexp_replace(date, '^\s+|\s+$', '', 'g'), 2) || '-' || substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 4, 2) || '-' || left(regexp_replace(date, '^\s+|\s+$', '', 'g'), 2), '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '\d{2}/\d{2}/\d{4}') THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') END
    )::DATE AS match_date FROM first_fx),
b AS (
    SELECT dl.match_id, m.match_date, datediff('day', m.match_date, (dl.ingested_at AT TIME ZONE 'UTC')::DATE) AS delay
    FROM deliveries dl JOIN m ON m.id = dl.match_id WHERE m.match_date IS NOT NULL
)
SELECT match_id, match_date, count(*) AS balls, count(*) FILTER (WHERE delay > 1) AS late_balls, max(delay)::INTEGER AS max_delay_days
FROM b GROUP BY ALL HAVING count(*) FILTER (WHERE delay > 1) > 0
