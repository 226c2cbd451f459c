WITH learners AS (
    SELECT userid, courseid, date_trunc('week', min(enrolment_time))::DATE AS cohort_week
    FROM (${plans/enrolment_facts}) WHERE active AND enrolment_time IS NOT NULL GROUP BY userid, courseid
), visits AS (
    SELECT courseid, cohort_week, ((ets::DATE - cohort_week) // 7)::INT AS week_no, userid
    FROM learners JOIN telemetry ON actor_id = userid AND object_rollup_l1 = courseid
    WHERE actor_type = 'User' AND ets >= cohort_week
    UNION
    SELECT courseid, cohort_week, 0, NULL FROM learners
)
SELECT courseid, cohort_week, week_no, cohort_size, count(userid) AS active_learners,
       count(userid) / cohort_size AS retention
FROM visits JOIN (SELECT courseid, cohort_week, count(*) AS cohort_size FROM learners GROUP BY ALL)
    USING (courseid, cohort_week)
GROUP BY courseid, cohort_week, week_no, cohort_size
