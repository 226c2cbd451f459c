SELECT *, actor_id AS userid, object_rollup_l1 AS courseid, object_id AS content_id,
       coalesce(list_filter(cdata, lambda c: lower(c.type) = 'attemptid')[1].id, '') AS attempt
FROM telemetry
WHERE eid = 'ASSESS' AND actor_type = 'User' AND object_rollup_l1 <> ''
  AND object_id IN (SELECT identifier FROM content_catalog WHERE contenttype = 'SelfAssess')
