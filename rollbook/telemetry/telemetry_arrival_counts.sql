WITH arrivals AS (
    SELECT mid, if(eid = 'ME_WORKFLOW_SUMMARY', 'summary', 'telemetry') AS source,
           (syncts + INTERVAL 330 MINUTE)::DATE AS sync_day, (ets + INTERVAL 330 MINUTE)::DATE AS event_day
    FROM telemetry
)
SELECT sync_day, source, count(*) AS total,
       count(*) FILTER (event_day = sync_day) AS same_day,
       count(*) FILTER (event_day = sync_day - 1) AS day_before,
       count(*) FILTER (event_day < sync_day - 1) AS older,
       count(*) FILTER (event_day > sync_day) AS ahead,
       count(*) FILTER (event_day IS NULL) AS undated,
       count(DISTINCT mid) AS distinct_mids
FROM arrivals
GROUP BY ALL
