WITH links(link, referred, found) AS (
    SELECT 'enrolment_user', [userid], userid IN (SELECT userid FROM user_account) FROM user_enrolments
    UNION ALL
    SELECT 'enrolment_course', [courseid], courseid IN (SELECT identifier FROM content_catalog) FROM user_enrolments
    UNION ALL
    SELECT 'enrolment_batch', [courseid, batchid], [courseid, batchid] IN (SELECT [courseid, batchid] FROM course_batch)
    FROM user_enrolments
    UNION ALL
    SELECT 'attempt_enrolment', [user_id, course_id, batch_id],
           [user_id, course_id, batch_id] IN (SELECT [userid, courseid, batchid] FROM user_enrolments)
    FROM assessment_aggregator
    UNION ALL
    SELECT 'attempt_content', [content_id], content_id IN (SELECT identifier FROM content_catalog)
    FROM assessment_aggregator
    UNION ALL
    SELECT 'consent_user', [user_id], user_id IN (SELECT userid FROM user_account) FROM user_consent
    UNION ALL
    SELECT 'user_root_org', [rootorgid], rootorgid IN (SELECT id FROM organisation) FROM user_account
    WHERE rootorgid IS NOT NULL
)
SELECT link, count(referred) AS checked, count(*) FILTER (NOT found) AS dangling,
       count(DISTINCT referred) FILTER (NOT found) AS missing_keys
FROM unnest(['enrolment_user', 'enrolment_course', 'enrolment_batch', 'attempt_enrolment', 'attempt_content',
             'consent_user', 'user_root_org']) AS names(link)
LEFT JOIN links USING (link)
GROUP BY link
