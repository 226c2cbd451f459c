SELECT user_id, course_id, batch_id, content_id,
       CASE WHEN identifier IS NOT NULL THEN coalesce(totalquestions, 0) END AS total_questions,
       contenttype IS NOT DISTINCT FROM 'SelfAssess'
           AND coalesce(len(list_filter(question, lambda q: q.id IS NOT NULL)), 0) <> total_questions AS invalid
FROM assessment_aggregator LEFT JOIN content_catalog ON identifier = content_id
