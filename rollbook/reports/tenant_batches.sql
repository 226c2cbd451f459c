SELECT b.courseid, b.batchid, coalesce(c.name, 'unknown') AS course_name, coalesce(b.name, 'unknown') AS batch_name,
       CASE b.status WHEN 0 THEN 'Upcoming' WHEN 1 THEN 'Ongoing' WHEN 2 THEN 'Expired'
            ELSE coalesce(b.status::VARCHAR, 'unknown') END AS batch_status,
       coalesce(o.slug, 'unknown') AS slug
FROM course_batch b
JOIN content_catalog c ON c.identifier = b.courseid AND c.status = 'Live' AND c.contenttype = 'Course'
JOIN organisation o ON o.id = c.channel
