SELECT batch_id, content_id, total_questions, count(*) FILTER (invalid) AS invalid_attempts,
       count(DISTINCT user_id) FILTER (invalid) AS affected_users, count(*) FILTER (NOT invalid) AS remaining
FROM (${repairs/checked_attempts})
GROUP BY ALL
