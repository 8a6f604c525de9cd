-- Long-form indicators of toss winner, toss decision and winner (first level dropped).
WITH first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
),
l AS (
    SELECT column_name, level FROM (
        SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "binary") AS pos FROM (
            SELECT DISTINCT 'toss_winner' AS column_name, toss_winner AS level FROM first_fx WHERE toss_winner IS NOT NULL
            UNION ALL SELECT DISTINCT 'toss_decision', toss_decision FROM first_fx WHERE toss_decision IS NOT NULL
            UNION ALL SELECT DISTINCT 'winner', winner FROM first_fx WHERE winner IS NOT NULL
        )
    ) WHERE pos > 1
)
SELECT f.id, l.column_name, l.level,
    coalesce(CASE l.column_name WHEN 'toss_winner' THEN f.toss_winner WHEN 'toss_decision' THEN f.toss_decision ELSE f.winner END = l.level, false) AS indicator
FROM first_fx f, l
