SELECT *, data ->> 'batchId' AS one_batch,
       CASE WHEN json_type(data, '$.batchFilter') = 'ARRAY' THEN data ->> '$.batchFilter[*]' END AS batch_list,
       CASE WHEN json_type(data, '$.searchFilter') = 'OBJECT'
           THEN data ->> '$.searchFilter.identifier[*]' END AS course_list,
       one_batch IS NULL AND coalesce(len(batch_list), 0) > 20 AS too_many
FROM (${ondemand/pending_requests})
WHERE job_id IN ('progress-exhaust', 'response-exhaust', 'userinfo-exhaust')
