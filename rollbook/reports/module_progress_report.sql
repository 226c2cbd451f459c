WITH nodes AS (
    SELECT courseid, place - 1 AS place, node ->> 'identifier' AS id,
           coalesce(TRY_CAST((node -> 'leafNodesCount')::VARCHAR AS INT), 0) AS leaves
    FROM (${plans/course_outlines}),
         unnest(list_prepend(root, json_extract(root, '$.children[*]'))) WITH ORDINALITY AS top(node, place)
    WHERE lower(node ->> 'contentType') = 'course' AND lower(node ->> 'visibility') = 'default'
      AND lower(node ->> 'mimeType') = 'application/vnd.content-collection'
), modules AS (
    SELECT courseid, id, arg_min(leaves, place) AS leaves FROM nodes WHERE place > 0 AND id IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT user_id, activity_id, context_id, agg['completedCount']::BIGINT AS done
    FROM user_activity_agg WHERE activity_type = 'Course'
)
SELECT a.user_id AS userid, b.courseid, b.batchid, coalesce(m.id, '') AS module_id,
       if(a.done >= c.leaves, 100, 100 * a.done // nullif(c.leaves, 0))::INT AS course_progress,
       if(x.done >= m.leaves, 100, 100 * x.done // nullif(m.leaves, 0))::INT AS module_progress
FROM counts a
JOIN course_batch b ON b.courseid = a.activity_id AND 'cb:' || b.batchid = a.context_id
JOIN nodes c ON c.courseid = b.courseid AND c.place = 0
LEFT JOIN modules m ON m.courseid = b.courseid
LEFT JOIN counts x ON x.user_id = a.user_id AND x.context_id = a.context_id AND x.activity_id = m.id
