SELECT courseid, batchid, count(*) AS enrolled,
       count(*) FILTER (lower(k.status) = 'active' AND coalesce(expiry > DATE '2024-07-01', true)) AS granted,
       count(*) FILTER (lower(k.status) = 'active' AND expiry <= DATE '2024-07-01') AS expired,
       count(k.user_id) FILTER (lower(k.status) IS DISTINCT FROM 'active') AS withdrawn,
       count(*) FILTER (k.user_id IS NULL) AS unanswered
FROM user_enrolments
JOIN content_catalog c ON c.identifier = courseid AND lower(userconsent) = 'yes'
LEFT JOIN user_consent k ON k.user_id = userid AND k.consumer_id = c.channel AND k.object_id = courseid
WHERE active
GROUP BY ALL
