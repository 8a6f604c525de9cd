-- Levels of the category columns with counts, code-point rank and the dropped first level.
WITH l AS (
    SELECT 'toss_winner' AS column_name, toss_winner AS level FROM fixtures
    UNION ALL SELECT 'toss_decision', toss_decision FROM fixtures
    UNION ALL SELECT 'winner', winner FROM fixtures
    UNION ALL SELECT 'country', country FROM stadiums
    UNION ALL SELECT 'pitch_soil_type', pitch_soil_type FROM stadiums
    UNION ALL SELECT 'wind_condition', wind_condition FROM stadiums
),
c AS (SELECT column_name, level, count(*) AS rows FROM l WHERE level IS NOT NULL GROUP BY ALL)
SELECT column_name, level, rows, row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "binary")::INTEGER AS position,
       row_number() OVER (PARTITION BY column_name ORDER BY level COLLATE "binary") = 1 AS dropped
FROM c
