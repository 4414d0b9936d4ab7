SELECT tracking_number, attempt_date, attempt_number, delivery_status, site_id,
    count(*) OVER parcel AS rows_seen, min(attempt_date) OVER parcel AS first_attempt_date
FROM delivery_attempts
WINDOW parcel AS (PARTITION BY tracking_number)
QUALIFY row_number() OVER (
    PARTITION BY tracking_number
    ORDER BY attempt_date DESC, attempt_number DESC, delivery_status DESC, site_id DESC NULLS LAST
) = 1
