WITH entries AS (
    SELECT user_id, content_id, q.id AS question_id, q.score AS score,
           list_distinct(flatten([map_keys(option) FOR option IN q.resvalues])) AS picked,
           count(*) OVER (PARTITION BY content_id, q.id) AS asked
    FROM (SELECT user_id, content_id, unnest(question) AS q FROM assessment_aggregator)
    WHERE q.type = 'mcq' AND q.id IS NOT NULL
)
SELECT content_id, question_id, choice, count(*) AS chosen, count(DISTINCT user_id) AS users,
       count(*) / max(asked) AS share, avg(score) AS mean_score
FROM (SELECT *, unnest(if(len(picked) > 0, picked, [''])) AS choice FROM entries)
GROUP BY ALL
