SELECT userid, courseid, batchid,
       list_sort(list_filter(map_keys(contentstatus), lambda content: NOT list_contains(leaves, content))) AS removed,
       len(kept_entries)::INT AS kept, done::INT AS done, finished
FROM (${repairs/enrolment_states})
WHERE completedon IS NULL AND leaves IS NOT NULL AND len(kept_entries) < cardinality(contentstatus)
