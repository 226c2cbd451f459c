SELECT request_id, entry_no, batchid, file_size,
       row_number() OVER line - 1 AS files_before,
       (sum(file_size) OVER line - file_size)::BIGINT AS bytes_before,
       files_before < 30 AND bytes_before < 1073741824 AS admitted
FROM (${ondemand/processed_files})
WINDOW line AS (PARTITION BY job_id, requested_channel ORDER BY dt_job_submitted NULLS LAST, request_id, entry_no)
