WITH boards AS (
    SELECT userid, framework, unnest(if(len(framework['board']) > 0, framework['board'], [NULL])) AS board
    FROM user_account
)
SELECT userid, board, unnest(if(len(framework['id']) > 0, framework['id'], [NULL])) AS framework_id,
       to_json(framework['medium'])::VARCHAR AS medium, to_json(framework['subject'])::VARCHAR AS subject,
       to_json(framework['gradeLevel'])::VARCHAR AS grade
FROM boards
