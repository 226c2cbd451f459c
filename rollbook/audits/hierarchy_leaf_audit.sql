WITH found AS (
    SELECT courseid, list(DISTINCT node_id) FILTER (is_leaf AND depth > 0) AS actual,
           list(DISTINCT node_id) FILTER (is_assessment) AS assessed
    FROM (${plans/course_nodes}) WHERE node_id IS NOT NULL GROUP BY courseid
), courses AS (
    SELECT courseid, root, declared_count, coalesce(actual, []) AS actual,
           list_distinct(coalesce(leaves, [])) AS listed, assessed
    FROM (SELECT identifier AS courseid FROM content_catalog WHERE contenttype = 'Course')
    LEFT JOIN (${plans/course_outlines}) USING (courseid)
    LEFT JOIN found USING (courseid)
)
SELECT courseid, root IS NOT NULL AS readable, declared_count, len(actual)::INT AS actual_count,
       list_sort([id FOR id IN actual IF NOT list_contains(listed, id)]) AS unlisted,
       list_sort([id FOR id IN listed IF NOT list_contains(actual, id)]) AS absent,
       list_sort(coalesce(assessed, [])) AS assessments,
       (SELECT count(*) FROM user_enrolments e
           WHERE e.courseid = c.courseid AND active AND completedon IS NULL) AS open_enrolments
FROM courses c
