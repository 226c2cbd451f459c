WITH entries AS (
    SELECT userid, courseid, batchid, unnest(certificates)['identifier'] AS id FROM user_enrolments
    UNION
    SELECT userid, courseid, batchid, unnest(issued_certificates)['identifier'] FROM user_enrolments
), listed AS (
    SELECT id, count(*) AS enrolments FROM entries WHERE id <> '' GROUP BY id
)
SELECT coalesce(l.id, r.id) AS certificate_id, coalesce(enrolments, 0) AS enrolments,
       CASE WHEN r.id IS NULL THEN 'not_registered'
            WHEN l.id IS NULL THEN 'not_listed'
            WHEN isrevoked THEN 'revoked'
            WHEN e.id IS NULL THEN 'mismatch'
            ELSE 'ok' END AS finding
FROM listed l
FULL JOIN (${plans/registered_certificates}) r ON r.id = l.id
LEFT JOIN entries e ON e.id = r.id AND e.userid = r.userid AND e.courseid = r.courseid AND e.batchid = r.batchid
