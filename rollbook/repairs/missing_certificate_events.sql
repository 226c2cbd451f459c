SELECT userid, courseid, batchid, batchid || '_' || courseid AS object_id,
       'LP-' || sha256(to_json([userid, courseid, batchid, '20240701'])::VARCHAR) AS mid,
       to_json({
           'eid': 'BE_JOB_REQUEST', 'ets': epoch_ms(TIMESTAMP '2024-07-01'), 'mid': mid,
           'actor': {'id': 'Course Certificate Generator', 'type': 'System'},
           'object': {'id': object_id, 'type': 'CourseCertificateGeneration'},
           'edata': {'userIds': [userid], 'action': 'issue-certificate', 'iteration': 1, 'batchId': batchid,
                     'reIssue': false, 'courseId': courseid}
       })::VARCHAR AS event
FROM (${plans/enrolment_facts}) JOIN course_batch USING (courseid, batchid)
WHERE completedon IS NOT NULL AND NOT is_certified AND cert_templates::VARCHAR ILIKE '%.svg%'
