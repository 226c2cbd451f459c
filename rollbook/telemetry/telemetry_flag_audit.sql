SELECT syncts::DATE AS sync_day, coalesce(eid, '') AS eid, count(*) AS events,
       count(*) FILTER (flags['user_data_retrieved']) AS user_data,
       count(*) FILTER (flags['content_data_retrieved']) AS content_data,
       count(*) FILTER (flags['device_data_retrieved']) AS device_data,
       count(*) FILTER (flags['dialcode_data_retrieved']) AS dialcode_data,
       count(*) FILTER (flags['collection_data_retrieved']) AS collection_data,
       count(*) FILTER (flags['derived_location_retrieved']) AS derived_location
FROM telemetry
GROUP BY ALL
