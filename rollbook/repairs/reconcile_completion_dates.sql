SELECT userid, courseid, batchid, 2 AS status,
       if(end_day < last_read, end_day::TIMESTAMPTZ, last_read) AS completedon,
       coalesce(end_day < last_read, false) AS capped
FROM (${repairs/enrolment_states}) e
WHERE finished AND e.completedon IS NULL AND known_batch AND len(finish_times) > 0
