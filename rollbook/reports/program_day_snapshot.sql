SELECT p.created_at AS day, coalesce(p.program_id, '') AS program_id, coalesce(rootorgid, '') AS rootorgid,
       coalesce(p.user_type, '') AS user_type, coalesce(p.user_locations['state_name'], '') AS state,
       count(*) AS total_count
FROM (SELECT rootorgid, unnest(programs) AS p FROM user_account)
WHERE p.created_at IS NOT NULL
GROUP BY ALL
