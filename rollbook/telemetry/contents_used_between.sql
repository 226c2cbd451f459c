SELECT object_id AS content_id, max(ets) AS last_used, identifier IS NOT NULL AS known, name
FROM telemetry LEFT JOIN content_catalog ON identifier = object_id
WHERE eid = 'ME_WORKFLOW_SUMMARY' AND object_id IS NOT NULL AND ets BETWEEN DATE '2024-06-01' AND DATE '2024-07-01'
GROUP BY ALL
