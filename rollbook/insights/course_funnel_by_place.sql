WITH learners AS (
    SELECT e.*, state, district, unnest(['district', 'state', 'course']) AS level,
           tried.userid IS NOT NULL AS has_attempt
    FROM (${plans/enrolment_facts}) e
    JOIN (${plans/user_places}) USING (userid)
    LEFT JOIN (SELECT DISTINCT user_id, course_id, batch_id
        FROM assessment_aggregator) AS tried(userid, courseid, batchid)
        USING (userid, courseid, batchid)
    WHERE active
)
SELECT courseid, level, if(level = 'course', '', coalesce(state, '')) AS state,
       if(level = 'district', coalesce(district, ''), '') AS district, count(*) AS enrolled,
       count(*) FILTER (cardinality(contentstatus) > 0) AS started, count(*) FILTER (has_attempt) AS assessed,
       count(completedon) AS completed, count(*) FILTER (is_certified) AS certified, count(DISTINCT userid) AS learners
FROM learners
GROUP BY ALL
