WITH attempts AS (
    SELECT user_id, course_id, batch_id, content_id, max(total_score) AS attempt_score
    FROM assessment_aggregator WHERE total_score IS NOT NULL GROUP BY ALL
), counters AS (
    SELECT user_id, activity_id AS course_id, context_id[4:] AS batch_id, counter.key[7:] AS content_id,
           counter.value AS counter_score
    FROM (SELECT *, unnest(map_entries(aggregates)) AS counter FROM user_activity_agg)
    WHERE activity_type = 'Course' AND context_id LIKE 'cb:%' AND counter.key LIKE 'score:%'
      AND counter.value IS NOT NULL
)
SELECT user_id, course_id, batch_id, content_id, attempt_score, counter_score,
       CASE WHEN counter_score IS NULL THEN 'no_counter' WHEN attempt_score IS NULL THEN 'no_attempt'
            WHEN counter_score < attempt_score THEN 'counter_lower' ELSE 'counter_higher' END AS finding
FROM attempts FULL JOIN counters USING (user_id, course_id, batch_id, content_id)
WHERE attempt_score IS DISTINCT FROM counter_score
