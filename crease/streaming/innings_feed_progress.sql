-- Latest position, wickets and runs per innings.
SELECT match_id, inning,
    max({'o': "over", 'b': ball}) FILTER (WHERE "over" IS NOT NULL AND ball IS NOT NULL).o AS last_over,
    max({'o': "over", 'b': ball}) FILTER (WHERE "over" IS NOT NULL AND ball IS NOT NULL).b AS last_ball,
    count(player_dismissed) AS wickets, coalesce(sum(total_runs), 0)::BIGINT AS runs,
    coalesce(bool_or(is_super_over = 1), false) AS super_over
FROM deliveries WHERE match_id IS NOT NULL AND inning IS NOT NULL GROUP BY match_id, inning
