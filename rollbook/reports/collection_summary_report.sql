WITH counted AS (
    SELECT courseid, batchid, userid, state, coalesce(district, '') AS district, completedon, is_certified
    FROM (${plans/enrolment_facts}) JOIN (${plans/user_places}) USING (userid)
    WHERE active AND state <> ''
), counts AS (
    SELECT courseid, batchid, state, district,
           count(*) AS enrolled, count(completedon) AS completed, count(*) FILTER (is_certified) AS certified
    FROM counted GROUP BY ALL
)
SELECT courseid, 'batch-' || batchid AS batchid, state, district, enrolled, completed, certified,
       c.name AS collection_name, c.channel, c.status AS content_status, coalesce(c.keywords, []) AS keywords,
       b.name AS batch_name, start_day, end_day, if(cardinality(cert_templates) > 0, 'Y', 'N') AS has_certificate,
       o.orgname
FROM counts
JOIN (${plans/batch_days}) b USING (courseid, batchid)
JOIN (SELECT courseid, batchid, min(userid) AS userid FROM counted GROUP BY ALL) USING (courseid, batchid)
JOIN user_account u USING (userid)
JOIN content_catalog c ON c.identifier = courseid
LEFT JOIN organisation o ON o.id = u.rootorgid
WHERE c.status IN ('Live', 'Unlisted', 'Retired')
