SELECT *, TRY_CAST((TRY_CAST(edata AS JSON) -> 'rating')::VARCHAR AS DOUBLE) AS rating
FROM telemetry
WHERE eid = 'FEEDBACK' AND object_id IS NOT NULL AND rating > 0
