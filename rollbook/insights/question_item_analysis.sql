WITH firsts AS (
    FROM assessment_aggregator
    QUALIFY row_number() OVER (
        PARTITION BY user_id, course_id, batch_id, content_id ORDER BY last_attempted_on NULLS LAST, attempt_id) = 1
), graded AS (
    SELECT user_id, course_id, batch_id, content_id, q
    FROM firsts, unnest(question) WITH ORDINALITY AS entries(q, place)
    WHERE q.id IS NOT NULL AND q.score IS NOT NULL AND q.max_score > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, course_id, batch_id, content_id, q.id ORDER BY place) = 1
), answers AS (
    SELECT *, q.score >= q.max_score AS correct,
           sum(q.score) OVER (PARTITION BY user_id, course_id, batch_id, content_id) - q.score AS rest
    FROM graded
)
SELECT content_id, q.id AS question_id, count(*) AS answers, count(*) FILTER (correct) / count(*) AS correct_share,
       avg(rest) FILTER (correct) AS rest_if_correct, avg(rest) FILTER (NOT correct) AS rest_if_wrong,
       median(q.duration::DOUBLE) AS median_seconds
FROM answers
GROUP BY ALL
