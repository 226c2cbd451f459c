WITH counters AS (
    SELECT user_id, activity_id, context_id, node_id,
           aggregates['score:' || node_id] AS score, coalesce(aggregates['max_score:' || node_id], 0) AS maximum
    FROM user_activity_agg
    JOIN (SELECT DISTINCT courseid, node_id FROM (${plans/course_nodes}) WHERE is_assessment) ON courseid = activity_id
    WHERE activity_type = 'Course' AND score IS NOT NULL
), scores AS (
    SELECT user_id, activity_id, context_id,
           ceil(100 * sum(score) / sum(maximum))::BIGINT || '%' AS total,
           list(node_id || '=' || CASE WHEN maximum > 0 THEN ceil(100 * score / maximum)::BIGINT || '%' ELSE '' END
                ORDER BY node_id) AS contents
    FROM counters GROUP BY ALL HAVING sum(maximum) > 0
)
SELECT courseid, batchid, userid, progress, coalesce(total, '') AS total_score, coalesce(contents, []) AS content_scores
FROM (${reports/enrolment_progress})
LEFT JOIN scores ON user_id = userid AND activity_id = courseid AND context_id = 'cb:' || batchid
