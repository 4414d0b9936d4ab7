WITH numbered AS (
    SELECT site_id, attempt_date, attempt_time, capacity,
        row_number() OVER (PARTITION BY site_id, attempt_date ORDER BY attempt_time) AS k
    FROM delivery_attempts
    JOIN sites USING (site_id)
    WHERE delivery_status = 'DELIVERED_TO_SITE' AND capacity > 0
)
SELECT site_id, attempt_date AS alert_date,
    min(attempt_time) FILTER (k / capacity > 0.85e0) AS alert_time,
    min(attempt_time) FILTER (k = capacity) AS full_time,
    count(*) AS daily_deliveries, capacity
FROM numbered
GROUP BY site_id, attempt_date, capacity
HAVING alert_time IS NOT NULL
