SELECT request_id, job_id,
       ((row_number() OVER (PARTITION BY job_id ORDER BY request_id) + 49) // 50)::INT AS batch_number,
       ((count(*) OVER (PARTITION BY job_id) + 49) // 50)::INT AS parallelism
FROM (${ondemand/pending_requests})
WHERE job_id IS NOT NULL
