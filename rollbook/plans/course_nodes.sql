WITH RECURSIVE nodes AS (
    SELECT courseid, '1' AS path, 0 AS depth, NULL::VARCHAR AS parent_id, root AS node FROM (${plans/course_outlines})
    UNION ALL
    SELECT courseid, path || '.' || place, depth + 1, node ->> 'identifier', child
    FROM nodes, unnest(json_extract(node, '$.children[*]')) WITH ORDINALITY AS children(child, place)
    WHERE json_type(child) = 'OBJECT'
)
SELECT courseid, path, depth, node ->> 'identifier' AS node_id, parent_id, node ->> 'contentType' AS content_type,
       coalesce(content_type = 'SelfAssess' OR ((node ->> 'objectType') = 'QuestionSet'
                AND (node ->> 'primaryCategory') = 'Practice Question Set'), false) AS is_assessment,
       (node ->> 'objectType') = 'QuestionSet' AND (node ->> 'primaryCategory') = 'Exam Question Set' AS is_exam,
       coalesce(json_type(node, '$.children'), 'NULL') = 'NULL' AS is_leaf
FROM nodes
