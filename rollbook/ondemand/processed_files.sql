SELECT request_id, job_id, requested_channel, dt_job_submitted, entry_no::INT AS entry_no,
       entry ->> 'batchId' AS batchid,
       entry ->> 'filePath' AS file_path, greatest(TRY_CAST((entry -> 'fileSize')::VARCHAR AS BIGINT), 0) AS file_size
FROM job_request,
     unnest(json_extract(TRY_CAST(processed_batches AS JSON), '$[*]')) WITH ORDINALITY AS entries(entry, entry_no)
