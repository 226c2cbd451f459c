WITH latest AS (
    SELECT *, count(*) OVER content AS attempts, max(total_score) OVER content AS best_score
    FROM assessment_aggregator
    WINDOW content AS (PARTITION BY user_id, course_id, batch_id, content_id)
    QUALIFY row_number() OVER (content ORDER BY last_attempted_on DESC NULLS LAST, attempt_id) = 1
)
SELECT user_id, course_id, batch_id, content_id, attempt_id, total_score, attempts, best_score,
       sum(total_score) OVER enrolment AS enrolment_score, sum(total_max_score) OVER enrolment AS enrolment_max,
       coalesce(ceil(100 * enrolment_score / nullif(enrolment_max, 0))::BIGINT || '%', '') AS enrolment_percent
FROM latest
WINDOW enrolment AS (PARTITION BY user_id, course_id, batch_id)
