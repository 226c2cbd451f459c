SELECT identifier AS courseid,
       root,
       json_extract_string(root, '$.leafNodes[*]') AS leaves,
       CASE WHEN json_type(root, '$.leafNodesCount') LIKE '%INT'
           THEN (root ->> 'leafNodesCount')::INT END AS declared_count,
       coalesce(declared_count, 0) AS leaf_count
FROM (SELECT identifier, TRY_CAST(hierarchy AS JSON) AS root FROM content_catalog)
WHERE json_type(root) = 'OBJECT'
