WITH compared AS (
    SELECT courseid, batchid, done, agg['completedCount'] AS counter
    FROM (${repairs/enrolment_states})
    LEFT JOIN user_activity_agg
           ON activity_type = 'Course' AND user_id = userid AND activity_id = courseid AND context_id = 'cb:' || batchid
    WHERE active AND leaves IS NOT NULL
)
SELECT courseid, batchid, count(*) AS enrolments, count(*) FILTER (counter IS NULL AND done > 0) AS no_counter,
       count(*) FILTER (counter < done) AS counter_lower, count(*) FILTER (counter > done) AS counter_higher
FROM compared
GROUP BY ALL
