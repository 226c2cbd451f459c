WITH tree AS (
    SELECT *, (courseid, path) IN (SELECT (courseid, regexp_replace(path, '\.?\d+$', '')) FROM (${plans/course_nodes})) AS is_unit
    FROM (${plans/course_nodes})
), units AS (
    SELECT unit.courseid, unit.node_id AS activity_id, list(DISTINCT leaf.node_id) AS leaves
    FROM tree unit
    LEFT JOIN tree leaf ON leaf.courseid = unit.courseid AND NOT leaf.is_unit AND starts_with(leaf.path, unit.path || '.')
    WHERE unit.is_unit AND unit.node_id IS NOT NULL
    GROUP BY unit.courseid, unit.path, unit.node_id
), counts AS (
    SELECT 'Course' AS activity_type, activity_id, userid AS user_id, 'cb:' || batchid AS context_id,
           max(len(list_filter(leaves, lambda leaf: contentstatus[leaf] = 2)))::INT AS completed_count
    FROM user_enrolments JOIN units USING (courseid)
    WHERE active
    GROUP BY ALL
)
SELECT activity_id, user_id, context_id, agg['completedCount'] AS old_count, completed_count,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN old_count = completed_count THEN 'kept' ELSE 'updated' END AS action
FROM counts LEFT JOIN (SELECT *, true AS stored FROM user_activity_agg) USING (activity_type, activity_id, user_id, context_id)
WHERE stored OR completed_count > 0
