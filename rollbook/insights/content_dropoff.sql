WITH steps AS (
    SELECT courseid, content_id, min(step)::INT AS step
    FROM (${plans/course_outlines}), unnest(leaves) WITH ORDINALITY AS listed(content_id, step)
    WHERE content_id IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT courseid, content_id, step, count(*) AS enrolled,
           count(*) FILTER (map_contains(contentstatus, content_id)) AS reached,
           count(*) FILTER (contentstatus[content_id] = 2) AS done,
           count(*) FILTER (completedon IS NULL AND lastreadcontentid = content_id) AS stopped
    FROM steps JOIN user_enrolments USING (courseid) WHERE active GROUP BY ALL
)
SELECT courseid, content_id, step, reached, done, stopped,
       lag(reached, 1, enrolled) OVER (PARTITION BY courseid ORDER BY step) - reached AS lost
FROM counts
