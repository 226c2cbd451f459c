SELECT e.*,
       coalesce(len(list_filter(map_entries(contentstatus),
                                lambda s: s.value = 2 AND NOT coalesce(list_contains(optionalnodes, s.key), false))),
                                0) AS done,
       CASE WHEN completedon IS NOT NULL OR done >= leaf_count THEN 100
            ELSE (200 * done + leaf_count) // (2 * leaf_count) END::INT AS progress
FROM (${reports/reported_enrolments}) e JOIN (${plans/course_outlines}) USING (courseid)
