WITH learners AS (
    SELECT courseid, batchid, content_id, count(*) AS attempts,
           max(total_score) > first(total_score ORDER BY last_attempted_on NULLS LAST, attempt_id) AS improved,
           first(100 * total_score / total_max_score ORDER BY last_attempted_on NULLS LAST, attempt_id) AS first_percent,
           first(100 * total_score / total_max_score ORDER BY total_score DESC, attempt_id) AS best_percent
    FROM user_enrolments JOIN assessment_aggregator ON (user_id, course_id, batch_id) = (userid, courseid, batchid)
    WHERE active AND total_score IS NOT NULL AND total_max_score > 0
    GROUP BY userid, courseid, batchid, content_id
), assessments AS (
    SELECT DISTINCT courseid, node_id AS content_id
    FROM (${plans/course_nodes})
    WHERE node_id IS NOT NULL AND (is_assessment OR is_exam)
)
SELECT courseid, batchid, content_id,
       (SELECT count(*) FROM user_enrolments e WHERE active AND (e.courseid, e.batchid) = (b.courseid, b.batchid)) AS enrolled,
       coalesce(sum(attempts), 0)::BIGINT AS attempts, count(attempts) AS attempted, count(*) FILTER (improved) AS improved,
       avg(first_percent) AS mean_first, avg(best_percent) AS mean_best, median(best_percent) AS median_best
FROM course_batch b JOIN assessments USING (courseid) LEFT JOIN learners USING (courseid, batchid, content_id)
GROUP BY courseid, batchid, content_id
