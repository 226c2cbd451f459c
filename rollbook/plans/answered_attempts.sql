WITH holding AS (
    SELECT userid, courseid, content_id, attempt, ets, TRY_CAST(edata AS JSON) AS payload,
           payload ->> '$.item.id' AS item,
           coalesce(TRY_CAST((payload -> 'score')::VARCHAR AS DOUBLE), 0) AS score,
           coalesce(TRY_CAST((payload -> '$.item.maxscore')::VARCHAR AS DOUBLE), 0) AS maxscore
    FROM (${plans/answers})
    WHERE userid IS NOT NULL AND ets IS NOT NULL AND item IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY userid, courseid, content_id, attempt, item ORDER BY ets DESC, score DESC, maxscore DESC) = 1
)
SELECT userid, courseid, content_id, attempt AS attempt_id, count(*) AS questions, sum(score) AS total_score,
       sum(maxscore) AS total_max_score, max(ets) AS last_attempted_on
FROM holding
GROUP BY ALL
