SELECT e.*, u.rootorgid, c.channel, c.userconsent, c.optionalnodes
FROM (${plans/enrolment_facts}) e
JOIN user_account u USING (userid)
JOIN course_batch b USING (courseid, batchid)
JOIN content_catalog c ON c.identifier = e.courseid
WHERE e.active AND (e.enrolleddate IS NOT NULL OR e.enrolled_date IS NOT NULL) AND c.status IN ('Live', 'Unlisted')
