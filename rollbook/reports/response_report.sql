WITH entries AS (
    SELECT *, unnest(if(len(question) > 0, generate_series(1, len(question)), [0])) AS entry_no, unnest(question) AS q
    FROM assessment_aggregator
), questions AS (
    SELECT *, list_transform([q.params, q.resvalues], lambda maps: if(entry_no = 0, '',
        replace(replace(replace(to_json(coalesce(maps, []))::VARCHAR, '\n', ''), '\', ''), '"', ''''))) AS shown
    FROM entries
)
SELECT courseid, batchid, userid, content_id, attempt_id, entry_no::INT AS entry_no,
       coalesce(c.name, '') AS content_name,
       last_attempted_on AS attempted_on, coalesce(q.id, '') AS question_id, coalesce(q.type, '') AS question_type,
       coalesce(q.title, '') AS question_title, round(q.duration)::BIGINT AS duration, q.score AS score,
       q.max_score AS max_score, shown[1] AS options, shown[2] AS response
FROM questions
JOIN (${reports/reported_enrolments}) ON userid = user_id AND courseid = course_id AND batchid = batch_id
LEFT JOIN content_catalog c ON c.identifier = content_id
