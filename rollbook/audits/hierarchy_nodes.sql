WITH nodes AS (${plans/course_nodes}), above AS (
    SELECT courseid, array_to_string(string_split(path, '.')[:unnest(generate_series(1, depth))], '.') AS path
    FROM nodes
)
SELECT courseid, path, depth, node_id, parent_id, content_type, is_assessment, coalesce(below, 0) AS descendants
FROM nodes LEFT JOIN (SELECT courseid, path, count(*) AS below FROM above GROUP BY ALL) USING (courseid, path)
