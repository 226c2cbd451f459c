SELECT *, TRY_CAST((payload -> 'time_spent')::VARCHAR AS DOUBLE) AS time_spent
FROM (SELECT *, TRY_CAST(edata AS JSON) AS payload FROM telemetry WHERE eid = 'ME_WORKFLOW_SUMMARY')
WHERE (payload ->> 'type') = 'content' AND (payload ->> 'mode') = 'play'
