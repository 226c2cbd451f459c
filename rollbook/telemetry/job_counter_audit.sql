SELECT ets::DATE AS day, payload ->> 'job-name' AS job_name,
       coalesce(sum((payload ->> 'success-message-count')::BIGINT), 0)::BIGINT AS success_message_count,
       coalesce(sum((payload ->> 'failed-message-count')::BIGINT), 0)::BIGINT AS failed_message_count,
       coalesce(sum((payload ->> 'duplicate-event-count')::BIGINT), 0)::BIGINT AS duplicate_event_count,
       coalesce(sum((payload ->> 'batch-success-count')::BIGINT), 0)::BIGINT AS batch_success_count,
       coalesce(sum((payload ->> 'batch-error-count')::BIGINT), 0)::BIGINT AS batch_error_count,
       coalesce(sum((payload ->> 'primary-route-success-count')::BIGINT), 0)::BIGINT AS primary_route_success_count,
       coalesce(sum((payload ->> 'secondary-route-success-count')::BIGINT), 0)::BIGINT AS secondary_route_success_count
FROM (SELECT ets, TRY_CAST(edata AS JSON) AS payload FROM telemetry WHERE eid = 'METRIC' AND ets IS NOT NULL)
WHERE job_name IN ('extractor', 'validator', 'deduplicator', 'router')
GROUP BY ALL
