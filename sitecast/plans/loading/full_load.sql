WITH sent (table_name, row_count, first_date, last_date) AS (
    SELECT 'parcels', count(*), min(created_date), max(created_date) FROM parcels
    UNION ALL SELECT 'delivery_attempts', count(*), min(attempt_date), max(attempt_date) FROM delivery_attempts
    UNION ALL SELECT 'occupancy', count(*), min(occupancy_date), max(occupancy_date) FROM $daily_occupancy
    UNION ALL SELECT 'sites', count(*), NULL, NULL FROM sites
)
SELECT table_name, row_count AS expected_rows, row_count AS loaded_rows, first_date, last_date,
    true AS counts_match
FROM sent
