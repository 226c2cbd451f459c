SELECT d.request_id, d.original_id, d.group_size, o.status, o.iteration, o.execution_time, o.dt_job_completed,
       coalesce(o.processed_batches, '[]') AS processed_batches, coalesce(o.download_urls, []) AS download_urls,
       if(length(o.err_message) > 300, left(o.err_message, 297) || '...', coalesce(o.err_message, '')) AS err_message
FROM (${ondemand/pending_requests}) d JOIN job_request o ON o.request_id = d.original_id
WHERE d.request_id <> d.original_id
