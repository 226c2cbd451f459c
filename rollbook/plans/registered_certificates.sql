SELECT id, isrevoked, createdat, TRY_CAST(data AS JSON) AS details,
       TRY_CAST(related AS JSON) ->> 'courseId' AS courseid, TRY_CAST(related AS JSON) ->> 'batchId' AS batchid,
       TRY_CAST(recipient AS JSON) ->> 'id' AS userid, TRY_CAST(recipient AS JSON) ->> 'name' AS recipient_name
FROM cert_registry
