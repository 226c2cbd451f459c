WITH stored AS (FROM (${repairs/enrolment_states}) WHERE known_batch), phases AS (
    SELECT false AS repaired, undated, enrolment_time, completedon, start_day, end_day, finished FROM stored
    UNION ALL
    SELECT true, undated AND first_read IS NULL AND start_day IS NULL,
           if(undated, greatest(first_read, start_day::TIMESTAMPTZ), enrolment_time),
           coalesce(completedon, CASE WHEN finished AND last_read IS NOT NULL
               THEN least(last_read, end_day::TIMESTAMPTZ) END),
           start_day, end_day, finished
    FROM stored
), findings AS (
    SELECT repaired, unnest([
        if(undated, 'missing_enrolment_date', NULL),
        if(completedon IS NULL, 'missing_completion_date', NULL),
        if(enrolment_time < start_day, 'enrolled_before_start', NULL),
        if(date_trunc('second', completedon) > end_day + 1, 'completed_after_end', NULL),
        if(completedon IS NULL AND finished, 'finished_without_date', NULL)]) AS metric
    FROM phases
)
SELECT metric, count(*) FILTER (NOT repaired) AS count_before, count(*) FILTER (repaired) AS count_after
FROM unnest(['missing_enrolment_date', 'missing_completion_date', 'enrolled_before_start', 'completed_after_end',
             'finished_without_date']) AS metrics(metric)
LEFT JOIN findings USING (metric)
GROUP BY metric
