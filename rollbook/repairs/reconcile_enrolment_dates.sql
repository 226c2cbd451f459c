SELECT userid, courseid, batchid,
       CASE WHEN known_batch THEN strftime(greatest(first_read, start_day::TIMESTAMPTZ), '%Y-%m-%d %H:%M:%S:000+0000')
            END AS enrolleddate,
       coalesce(active, true) AS active
FROM (${repairs/enrolment_states})
WHERE undated
