WITH stored (table_name, stored_on) AS (
    SELECT 'parcels', created_date FROM parcels
    UNION ALL SELECT 'delivery_attempts', attempt_date FROM delivery_attempts
    UNION ALL SELECT 'occupancy', occupancy_date FROM occupancy
    UNION ALL SELECT 'predictions', prediction_date FROM predictions
    UNION ALL SELECT 'ingest_log', batch_date FROM ingest_log
), judged AS (
    SELECT *, if(
        table_name = 'predictions',
        NOT EXISTS (FROM ingest_log),
        stored_on NOT IN (SELECT batch_date FROM ingest_log)
    ) AS stays
    FROM stored
)
SELECT table_name, count(stored_on) AS rows_before, count(*) FILTER (stays) AS rows_after,
    max(stored_on) FILTER (stays) AS last_date_after
FROM (SELECT unnest(['parcels', 'delivery_attempts', 'occupancy', 'predictions', 'ingest_log']) AS table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
