WITH batches AS (${repairs/due_statuses})
SELECT courseid, coalesce(batchid, '') AS batchid, name, due AS status, start_day, end_day,
       coalesce(closing_day, end_day - 1) AS enrolment_end_day, enrollmenttype
FROM (SELECT DISTINCT courseid FROM batches WHERE status <> due) LEFT JOIN (FROM batches WHERE due < 2) USING (courseid)
