SELECT DATE '2024-07-01' AS snapshot_day,
       courseid AS collection_id, batchid AS batch_id, state AS user_state, district AS user_district,
       enrolled AS total_enrolment, completed AS total_completion, certified AS total_certificates_issued,
       channel AS content_channel, end_day AS batch_end_date
FROM (${reports/collection_summary_report})
WHERE end_day IS NULL OR end_day >= snapshot_day - 1
