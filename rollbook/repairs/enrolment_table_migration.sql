SELECT batchid, courseid, count(*) AS row_count, count(*) FILTER (active) AS active_rows,
       count(completedon) AS completed_rows,
       coalesce(sum(cardinality(contentstatus)), 0)::BIGINT AS status_entries,
       sum(coalesce(len(certificates), 0) + coalesce(len(issued_certificates), 0))::BIGINT AS certificate_entries,
       coalesce(sum(len(consumption)), 0)::BIGINT AS consumption_entries,
       min(userid) AS first_userid, max(userid) AS last_userid
FROM user_enrolments
GROUP BY ALL
