WITH requests AS (
    SELECT *, status IN ('SUBMITTED', 'FAILED') AND iteration < 3 AS waits FROM job_request
)
SELECT coalesce(job_id, '') AS job_id, coalesce(requested_channel, '') AS requested_channel, count(*) AS requests,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'PROCESSING') AS processing,
       count(*) FILTER (waits) AS pending,
       count(*) FILTER (status = 'FAILED' AND iteration >= 3) AS given_up,
       pending - count(DISTINCT [request_data, coalesce(encryption_key, ''), requested_by])
           FILTER (waits) AS duplicates,
       min(dt_job_submitted) FILTER (waits) AS oldest_pending,
       avg(execution_time) FILTER (status = 'SUCCESS') / 1000 AS mean_seconds
FROM requests
GROUP BY 1, 2
