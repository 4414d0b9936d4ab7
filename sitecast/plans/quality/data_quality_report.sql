WITH shapes AS (
    SELECT table_name, row_count, count(*)::INT AS column_count, sum(null_count)::BIGINT AS null_cells,
        (count(*) FILTER (null_count > 0))::INT AS columns_with_nulls
    FROM $profile_columns
    GROUP BY ALL
), contents (table_name, distinct_entities, first_date, last_date) AS (
    SELECT 'parcels', count(DISTINCT tracking_number), min(created_date), max(created_date) FROM parcels
    UNION ALL
    SELECT 'delivery_attempts', count(DISTINCT tracking_number), min(attempt_date), max(attempt_date)
    FROM delivery_attempts
    UNION ALL
    SELECT 'occupancy', count(DISTINCT site_id), min(occupancy_date), max(occupancy_date) FROM occupancy
    UNION ALL
    SELECT 'sites', count(DISTINCT site_id), NULL, NULL FROM sites
)
SELECT *, (sum(row_count) OVER ())::BIGINT AS total_rows
FROM shapes
JOIN contents USING (table_name)
