WITH local_days AS (
    SELECT courseid, batchid, name, status, enrollmenttype,
           coalesce((start_date + INTERVAL 330 MINUTE)::DATE, legacy_start) AS start_day,
           coalesce((end_date + INTERVAL 330 MINUTE)::DATE, legacy_end) AS end_day,
           coalesce((enrollment_enddate + INTERVAL 330 MINUTE)::DATE, legacy_closing) AS closing_day
    FROM (${plans/batch_days})
)
SELECT *, CASE WHEN DATE '2024-07-01' > end_day THEN 2 WHEN DATE '2024-07-01' >= start_day THEN 1 ELSE status END AS due
FROM local_days
