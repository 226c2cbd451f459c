WITH issued AS (
    SELECT DISTINCT courseid, batchid, userid, unnest(issued_certificates)['identifier'] AS certificate_id
    FROM user_enrolments
)
SELECT courseid, batchid, userid, content_id, certificate_id,
       count(*) FILTER (invalid) AS invalid_attempts, count(*) FILTER (NOT invalid) AS valid_attempts
FROM issued JOIN (${repairs/checked_attempts}) ON user_id = userid AND course_id = courseid AND batch_id = batchid
WHERE certificate_id <> ''
GROUP BY ALL
HAVING invalid_attempts > 0
