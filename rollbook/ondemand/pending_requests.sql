SELECT *, TRY_CAST(request_data AS JSON) AS data,
       first_value(request_id) OVER (alike ORDER BY dt_job_submitted NULLS LAST, request_id) AS original_id,
       count(*) OVER alike AS group_size
FROM job_request
WHERE status IN ('SUBMITTED', 'FAILED') AND iteration < 3
WINDOW alike AS (PARTITION BY job_id, request_data, coalesce(encryption_key, ''), requested_by)
