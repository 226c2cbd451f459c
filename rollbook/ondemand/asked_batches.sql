WITH requests AS (${ondemand/batch_requests}), asked AS (
    SELECT request_id, courseid, batchid
    FROM (SELECT request_id, unnest(if(one_batch IS NULL, batch_list, [one_batch])) AS batchid FROM requests)
    JOIN course_batch USING (batchid)
    UNION
    SELECT request_id, courseid, batchid
    FROM (SELECT request_id, unnest(course_list) AS courseid FROM requests
        WHERE one_batch IS NULL AND batch_list IS NULL)
    JOIN course_batch USING (courseid)
)
SELECT r.*, courseid, batchid, c.channel, coalesce(c.status IN ('Live', 'Unlisted'), false) AS published,
       EXISTS (FROM (${ondemand/processed_files}) f
           WHERE f.request_id = r.request_id AND f.batchid = a.batchid) AS processed
FROM requests r JOIN asked a USING (request_id) LEFT JOIN content_catalog c ON c.identifier = courseid
