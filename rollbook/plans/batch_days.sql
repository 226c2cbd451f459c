WITH legacy AS (
    SELECT *,
           TRY_CAST(regexp_extract(startdate, '^\d{4}-\d\d-\d\d$') AS DATE) AS legacy_start,
           TRY_CAST(regexp_extract(enddate, '^\d{4}-\d\d-\d\d$') AS DATE) AS legacy_end,
           TRY_CAST(regexp_extract(enrollmentenddate, '^\d{4}-\d\d-\d\d$') AS DATE) AS legacy_closing
    FROM course_batch
)
SELECT *, coalesce(start_date::DATE, legacy_start) AS start_day, coalesce(end_date::DATE, legacy_end) AS end_day
FROM legacy
