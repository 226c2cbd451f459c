WITH distinct_plays AS (
    SELECT DISTINCT actor_id, object_rollup_l1, mid, ets, edata, time_spent FROM (${plans/plays}) WHERE time_spent > 0
), completions AS (
    SELECT userid, courseid, batchid, (epoch_us(completedon) - epoch_us(enrolment_time)) / 86400e6 AS days,
           coalesce(sum(time_spent), 0) / 60 AS minutes
    FROM (${plans/enrolment_facts})
    LEFT JOIN distinct_plays
        ON actor_id = userid AND object_rollup_l1 = courseid AND ets BETWEEN enrolment_time AND completedon
    WHERE active AND completedon >= enrolment_time
    GROUP BY ALL
)
SELECT courseid, count(*) AS completions, count(*) FILTER (minutes > 0) AS with_plays, median(days) AS median_days,
       avg(minutes) AS mean_minutes
FROM completions
GROUP BY courseid
