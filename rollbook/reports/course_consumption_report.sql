WITH in_batches AS (
    SELECT *, list_filter(cdata, lambda c: c.type = 'batch') AS batches FROM (${plans/plays})
), minutes AS (
    SELECT ets::DATE AS day, coalesce(object_rollup_l1, '') AS courseid, coalesce(actor_id, '') AS userid,
           coalesce(batches[1].id, '') AS batchid, sum(coalesce(time_spent, 0)) / 60 AS minutes
    FROM in_batches
    WHERE pdata_id IN ('lms.app', 'lms.portal') AND ets IS NOT NULL AND len(batches) > 0
    GROUP BY ALL
)
SELECT minutes.*, coalesce(course_name, '') AS course_name, coalesce(batch_name, '') AS batch_name,
       coalesce(batch_status, '') AS batch_status, coalesce(slug, 'unknown') AS slug
FROM minutes LEFT JOIN (${reports/tenant_batches}) USING (courseid, batchid)
