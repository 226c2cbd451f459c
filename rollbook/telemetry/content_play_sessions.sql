SELECT coalesce(object_id, '') AS content_id, coalesce(pdata_id, '') AS pdata_id, count(*) AS play_sessions,
       sum(coalesce(time_spent, 0)) AS total_time_spent
FROM (${plans/plays})
WHERE pdata_pid IS DISTINCT FROM 'creation-portal'
GROUP BY ALL
