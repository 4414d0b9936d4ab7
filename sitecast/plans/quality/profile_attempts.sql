WITH categories AS (
    SELECT 'status' AS breakdown, delivery_status AS category FROM delivery_attempts
    UNION ALL SELECT 'attempt_number', attempt_number::VARCHAR FROM delivery_attempts
)
SELECT breakdown, category, count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM delivery_attempts) AS share_pct,
    (SELECT count(DISTINCT tracking_number) FROM delivery_attempts) AS distinct_parcels,
    (SELECT count(*) / count(DISTINCT tracking_number) FROM delivery_attempts) AS attempts_per_parcel,
    (SELECT min(attempt_date) FROM delivery_attempts) AS first_date,
    (SELECT max(attempt_date) FROM delivery_attempts) AS last_date,
    (SELECT count(*) FROM delivery_attempts WHERE delivery_status = 'FAILED_NO_CAPACITY') AS no_capacity_rows
FROM categories
GROUP BY breakdown, category
