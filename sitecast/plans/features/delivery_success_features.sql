WITH daily AS (
    SELECT s.site_id, attempt_date AS feature_date, count(*) AS nearby_attempts,
        count(*) FILTER (delivery_status = 'DELIVERED_TO_CUSTOMER') AS door_deliveries
    FROM delivery_attempts
    JOIN $attempt_destinations USING (tracking_number, attempt_date)
    JOIN sites s ON $great_circle_metres <= 1000
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(door_deliveries) / sum(nearby_attempts)
    FROM daily earlier
    WHERE earlier.site_id = daily.site_id AND daily.feature_date - earlier.feature_date BETWEEN 1 AND 7
) AS success_rate_prev_7d
FROM daily
