WITH policies AS (SELECT id, TRY_CAST(preferences AS JSON) AS policy FROM organisation)
SELECT request_id,
       coalesce(nullif(policy -> 'job' -> job_id ->> 'level', ''), policy ->> 'level', '') AS level,
       list_filter(['email', 'phone', 'username'], lambda field: job_id = 'userinfo-exhaust'
                   AND NOT coalesce(list_contains(policy ->> '$.piiFields[*]', field), false)) AS missing_fields,
       job_id IS DISTINCT FROM 'userinfo-exhaust' OR (len(missing_fields) = 0 AND level IN (
           'PASSWORD_PROTECTED_DATASET', 'TEXT_KEY_ENCRYPTED_DATASET', 'PUBLIC_KEY_ENCRYPTED_DATASET')) AS allowed
FROM (${ondemand/pending_requests}) LEFT JOIN policies ON id = requested_channel
