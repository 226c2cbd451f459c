SELECT userid, courseid, e.content_id, e.attempt_id, questions, e.total_score AS event_score, batch_id AS batchid,
       a.total_score AS stored_score,
       CASE WHEN batch_id IS NULL THEN 'not_stored'
            WHEN stored_score IS NULL THEN 'unscored'
            WHEN stored_score < event_score - 1e-6 THEN 'stored_lower'
            WHEN stored_score > event_score + 1e-6 THEN 'stored_higher' END AS finding
FROM (${plans/answered_attempts}) e
LEFT JOIN assessment_aggregator a
       ON user_id = userid AND course_id = courseid AND a.content_id = e.content_id AND a.attempt_id = e.attempt_id
WHERE e.attempt_id <> '' AND finding IS NOT NULL
