SELECT courseid, batchid, '01-07-2024' AS report_date, course_name, batch_name, batch_status, slug,
       count(userid) AS enrolments, count(completedon) AS completions
FROM (${reports/tenant_batches}) LEFT JOIN (FROM user_enrolments WHERE active) USING (courseid, batchid)
GROUP BY ALL
