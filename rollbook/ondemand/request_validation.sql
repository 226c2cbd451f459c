WITH found AS (
    SELECT request_id, bool_or(published) AS any_published FROM (${ondemand/asked_batches}) GROUP BY ALL
)
SELECT request_id,
       CASE WHEN json_type(r.data) IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            WHEN r.encryption_key IS NULL AND r.job_id IN ('userinfo-exhaust', 'program-user-exhaust') THEN 'no_key'
            WHEN r.job_id = 'program-user-exhaust' THEN 'ok'
            WHEN one_batch IS NULL AND batch_list IS NULL AND course_list IS NULL THEN 'no_selector'
            WHEN too_many THEN 'too_many_batches'
            WHEN any_published IS NULL THEN 'no_batch'
            WHEN NOT any_published THEN 'retired'
            ELSE 'ok' END AS reason,
       if(reason = 'ok', r.status, 'FAILED') AS status,
       if(reason = 'ok', r.iteration, r.iteration + 1) AS iteration
FROM (${ondemand/pending_requests}) r
LEFT JOIN (${ondemand/batch_requests}) b USING (request_id)
LEFT JOIN found USING (request_id)
WHERE b.job_id IS NOT NULL OR r.job_id = 'program-user-exhaust'
