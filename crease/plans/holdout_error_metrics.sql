-- Error of predicting each innings score by the mean score of its innings number.
WITH inn AS (
    SELECT match_id, inning, coalesce(sum(total_runs), 0)::BIGINT AS inning_score
    FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL
    GROUP BY match_id, inning
),
p AS (SELECT inning, avg(inning_score) AS prediction FROM inn GROUP BY inning)
SELECT count(*) AS n, avg(abs(inn.inning_score - p.prediction)) AS mae, sqrt(avg((inn.inning_score - p.prediction) ^ 2)) AS rmse
FROM inn JOIN p USING (inning)
