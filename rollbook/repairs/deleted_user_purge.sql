WITH tables(table_name, owned) AS (
    VALUES ('user_enrolments', true), ('assessment_aggregator', true), ('user_activity_agg', true),
           ('user_consent', true), ('telemetry', false), ('cert_registry', false)
), traces(table_name, person) AS (
    SELECT 'user_enrolments', userid FROM user_enrolments
    UNION ALL SELECT 'assessment_aggregator', user_id FROM assessment_aggregator
    UNION ALL SELECT 'user_activity_agg', user_id FROM user_activity_agg
    UNION ALL SELECT 'user_consent', user_id FROM user_consent
    UNION ALL SELECT 'telemetry', actor_id FROM telemetry
    UNION ALL SELECT 'cert_registry', TRY_CAST(recipient AS JSON) ->> '$.id' FROM cert_registry
), deleted AS (
    SELECT person, true AS gone FROM traces JOIN tables USING (table_name) WHERE owned
    EXCEPT SELECT userid, true FROM user_account
)
SELECT table_name, count(traces.table_name) AS rows_before, rows_before - count(gone) FILTER (owned) AS rows_after,
       count(gone) AS purged, count(DISTINCT person) FILTER (gone) AS users,
       count(DISTINCT person) FILTER (gone IS NULL) AS ids_left
FROM tables LEFT JOIN traces USING (table_name) LEFT JOIN deleted USING (person)
GROUP BY table_name
