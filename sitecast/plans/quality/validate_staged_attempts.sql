WITH checked AS (
    SELECT *, CASE
        WHEN (length(attempt_id) <= 50) IS NOT TRUE THEN 'attempt_id'
        WHEN (length(tracking_number) <= 50) IS NOT TRUE THEN 'tracking_number'
        WHEN (length(attempt_date) = 10 AND try_cast(attempt_date AS DATE)::VARCHAR = attempt_date) IS NOT TRUE
            THEN 'attempt_date'
        WHEN regexp_full_match(attempt_number, '-?[0-9]{1,18}') IS NOT TRUE THEN 'attempt_number'
        WHEN (length(delivery_status) <= 50) IS NOT TRUE THEN 'delivery_status'
        WHEN driver_id IS NULL THEN 'driver_id'
        WHEN (regexp_full_match(attempt_time, '[0-9]{2}:[0-5][0-9]') AND attempt_time < '24') IS NOT TRUE
            THEN 'attempt_time'
        WHEN length(failure_reason) > 100 THEN 'failure_reason'
    END AS failed_column
    FROM staged_attempts
)
SELECT staged_id, checked.failed_column, valid.attempt_id, valid.tracking_number,
    try_cast(valid.attempt_date AS DATE) AS attempt_date,
    try_cast(valid.attempt_number AS BIGINT) AS attempt_number,
    valid.delivery_status, valid.site_id, valid.driver_id, valid.attempt_time, valid.failure_reason
FROM checked
LEFT JOIN (SELECT * FROM checked WHERE failed_column IS NULL) valid USING (staged_id)
