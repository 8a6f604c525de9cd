-- Toss decisions and how often the toss winner wins.
WITH first_fx AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos) AS rn
        FROM (SELECT *, row_number() OVER () AS pos FROM fixtures)
    ) WHERE rn = 1
)
SELECT lower(regexp_replace(toss_decision, '^\s+|\s+$', '', 'g')) AS decision, count(DISTINCT id) AS matches,
    count(*) FILTER (WHERE winner IS NOT NULL) AS decided,
    count(*) FILTER (WHERE winner IS NOT NULL AND winner = toss_winner) AS toss_winner_won,
    CASE WHEN count(*) FILTER (WHERE winner IS NOT NULL) > 0
         THEN (count(*) FILTER (WHERE winner IS NOT NULL AND winner = toss_winner))::DOUBLE / count(*) FILTER (WHERE winner IS NOT NULL) END AS win_share
FROM first_fx GROUP BY 1
