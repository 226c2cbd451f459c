WITH units AS (
    SELECT *, row_number() OVER (
        PARTITION BY requested_channel ORDER BY dt_job_submitted NULLS LAST, request_id, batchid,
        courseid) <= 30 AS runs
    FROM (${ondemand/asked_batches})
    WHERE job_id = 'progress-exhaust' AND request_id = original_id AND published AND NOT processed AND NOT too_many
      AND courseid IN (SELECT courseid FROM (${plans/course_outlines}))
), outcomes AS (
    SELECT request_id, bool_and(runs) AS finished, count(DISTINCT (courseid, batchid)) FILTER (runs) AS batches_run,
           count(e.userid) FILTER (runs AND requested_channel IN ('System', u.channel, e.rootorgid)) AS learners
    FROM units u LEFT JOIN (${reports/reported_enrolments}) e USING (courseid, batchid)
    GROUP BY ALL
)
SELECT r.request_id, r.original_id AS served_by,
       CASE finished WHEN true THEN 'SUCCESS' WHEN false THEN 'SUBMITTED' ELSE 'FAILED' END AS status,
       original.iteration + (finished IS NULL)::INT AS iteration,
       coalesce(batches_run, 0)::INT AS batches_run, coalesce(learners, 0) AS learners
FROM (${ondemand/pending_requests}) r
JOIN job_request original ON original.request_id = r.original_id
LEFT JOIN outcomes ON outcomes.request_id = r.original_id
WHERE r.job_id = 'progress-exhaust'
