SELECT e.*, o.leaves, b.start_day, b.end_day, b.batchid IS NOT NULL AS known_batch,
       coalesce(list_filter(map_entries(contentstatus), lambda s: list_contains(leaves, s.key)), []) AS kept_entries,
       len(list_filter(kept_entries, lambda s: s.value = 2)) AS done,
       coalesce(len(kept_entries) > 0 AND done = leaf_count, false) AS finished,
       [r.time FOR r IN reads IF r.status = 2] AS finish_times,
       date_trunc('second', list_max(finish_times)) AS last_read,
       date_trunc('second', list_min([r.time FOR r IN reads])) AS first_read,
       enrolleddate IS NULL AND enrolled_date IS NULL AS undated
FROM (${plans/enrolment_facts}) e
LEFT JOIN (${plans/course_outlines}) o ON o.courseid = e.courseid
LEFT JOIN (${plans/batch_days}) b ON b.courseid = e.courseid AND b.batchid = e.batchid
