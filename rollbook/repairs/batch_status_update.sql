SELECT courseid, batchid, start_day, end_day, b.status AS old_status,
       CASE WHEN b.status IS NOT NULL THEN due END AS status, coalesce(b.status <> due, false) AS changed
FROM (${repairs/due_statuses}) b
