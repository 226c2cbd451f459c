WITH events AS (
    -- Merging into an empty object leaves out the null fields.
    SELECT courseid, batchid, userid, content_id, ets, edata,
           if(attempt = '', md5(content_id || courseid || userid || batchid), attempt) AS attempt_id,
           json_merge_patch('{}', to_json({
               'eid': eid, 'mid': mid, 'ets': epoch_ms(ets), 'syncts': epoch_ms(syncts),
               'actor': {'id': actor_id, 'type': actor_type},
               'context': {'channel': channel, 'pdata': {'id': pdata_id, 'pid': pdata_pid}, 'cdata': cdata},
               'object': {'id': object_id, 'rollup': {'l1': object_rollup_l1}},
               'flags': flags, 'edata': coalesce(TRY_CAST(edata AS JSON), to_json(edata))
           })) AS event
    FROM (${plans/answers}) JOIN user_enrolments USING (userid, courseid)
    WHERE active AND enrolleddate IS NOT NULL
)
SELECT courseid, batchid, userid, content_id, attempt_id, count(*) AS events, min(ets) AS first_ets,
       max(ets) AS last_ets,
       coalesce(sum(strlen(edata)), 0)::BIGINT AS edata_bytes,
       strlen(to_json({
           'assessmentTs': epoch_ms(TIMESTAMP '2024-07-01'), 'batchId': batchid, 'courseId': courseid, 'userId': userid,
           'attemptId': attempt_id, 'contentId': content_id, 'events': list(event)
       })::VARCHAR) > 1000000 AS oversize
FROM events
GROUP BY courseid, batchid, userid, content_id, attempt_id
