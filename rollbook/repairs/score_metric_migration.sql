WITH contents AS (
    SELECT user_id, course_id AS activity_id, 'cb:' || batch_id AS context_id, content_id,
           max(total_score) AS score, min(total_max_score) AS max_score, count(*)::DOUBLE AS attempts_count
    FROM assessment_aggregator GROUP BY ALL
), activity AS (
    FROM user_activity_agg SEMI JOIN contents USING (user_id, activity_id, context_id)
), layers AS (
    SELECT a.*, 1 AS layer, unnest(map_keys(agg)) AS metric, unnest(map_values(agg))::DOUBLE AS value FROM activity a
    UNION ALL
    SELECT a.*, 2, unnest(map_keys(aggregates)), unnest(map_values(aggregates)) FROM activity a
    UNION ALL
    SELECT a.*, 3, figure || ':' || content_id, amount
    FROM activity a
    JOIN (FROM contents UNPIVOT (amount FOR figure IN (score, max_score, attempts_count)))
        USING (user_id, activity_id, context_id)
)
SELECT activity_type, activity_id, user_id, context_id, metric, value,
       coalesce(agg_last_updated[metric], CASE WHEN layer = 3
           THEN TIMESTAMPTZ '2024-07-01 00:00:00+00' END) AS updated_on
FROM layers
QUALIFY row_number() OVER (PARTITION BY activity_type, activity_id, user_id, context_id, metric ORDER BY layer DESC) = 1
