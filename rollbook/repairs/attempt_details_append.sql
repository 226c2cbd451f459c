WITH attempts AS (
    SELECT user_id, course_id AS activity_id, 'cb:' || batch_id AS context_id,
           list(attempt_id ORDER BY content_id, attempt_id) AS made
    FROM assessment_aggregator GROUP BY ALL
), lists AS (
    SELECT *, coalesce([json_extract_string(TRY_CAST(entry AS JSON), '$.attempt_id') FOR entry IN agg_details],
           []) AS listed,
           list_filter(made, lambda id: NOT list_contains(listed, id)) AS missing
    FROM user_activity_agg JOIN attempts USING (user_id, activity_id, context_id)
)
SELECT activity_type, activity_id, user_id, context_id, len(listed)::INT AS kept, len(missing)::INT AS appended,
       [coalesce(id, '') FOR id IN listed || missing] AS attempt_ids
FROM lists
