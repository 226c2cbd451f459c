WITH templates AS (
    SELECT courseid, batchid, t.key, lower(coalesce(t.value['name'], '')) AS name, t.value['identifier'] AS identifier,
           coalesce(t.value['url'], '') AS url
    FROM (SELECT courseid, batchid, unnest(map_entries(cert_templates)) AS t FROM course_batch)
)
SELECT c.id AS old_id, c.courseid, c.batchid, coalesce(userid, '') AS user_id,
       coalesce(recipient_name, '') AS recipient_name,
       coalesce(details ->> '$.badge.name', '') AS course_name,
       coalesce(details ->> 'issuedOn', strftime(createdat, '%Y-%m-%dT%H:%M:%SZ'), '') AS issued_date,
       coalesce(t.identifier, '') AS template_id,
       replace(coalesce(t.url, ''), 'CLOUD_BASE_PATH', 'https://store.example/content') AS template_url,
       CASE WHEN t.key IS NULL THEN 'no_template' WHEN t.url = '' THEN 'no_url' ELSE 'event' END AS outcome
FROM (${plans/registered_certificates}) c
SEMI JOIN course_batch b ON b.courseid = c.courseid AND b.batchid = c.batchid
LEFT JOIN templates t ON t.courseid = c.courseid AND t.batchid = c.batchid
                     AND t.name = lower(coalesce(details ->> '$.badge.criteria.narrative', ''))
WHERE NOT isrevoked
QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY t.key) = 1
