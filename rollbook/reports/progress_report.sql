WITH best AS (
    SELECT a.*,
           TRY_CAST(regexp_extract(grand_total, '^([^/]*)/([^/]*)$', 1) AS DOUBLE) AS got,
           TRY_CAST(regexp_extract(grand_total, '^([^/]*)/([^/]*)$', 2) AS DOUBLE) AS possible
    FROM assessment_aggregator a
    SEMI JOIN (${plans/course_nodes}) n ON n.courseid = a.course_id AND n.node_id = a.content_id AND n.is_assessment
    QUALIFY row_number() OVER (
        PARTITION BY user_id, course_id, batch_id, content_id ORDER BY total_score DESC NULLS LAST, attempt_id) = 1
), scores AS (
    SELECT user_id AS userid, course_id AS courseid, batch_id AS batchid,
           ceil(100 * sum(total_score) / nullif(sum(total_max_score), 0))::BIGINT || '%' AS total,
           list(content_id || '=' || coalesce(ceil(100 * got / nullif(possible, 0))::BIGINT || '%', '')
                ORDER BY content_id) AS contents
    FROM best GROUP BY ALL
)
SELECT courseid, batchid, userid, coalesce(state, '') AS state, coalesce(district, '') AS district,
       coalesce(strftime(enrolment_time, '%d/%m/%Y'), '') AS enrolment_date,
       coalesce(strftime(completedon, '%d/%m/%Y'), '') AS completion_date,
       if(is_certified, 'Issued', '') AS certificate_status,
       progress, coalesce(total, '') AS total_score, coalesce(contents, []) AS content_scores
FROM (${reports/enrolment_progress})
JOIN (${plans/user_places}) USING (userid)
LEFT JOIN scores USING (userid, courseid, batchid)
