-- The destination that each tracking number had on each day that it was tried.
SELECT a.tracking_number, attempt_date, destination_lat AS lat, destination_lon AS lon
FROM delivery_attempts a
JOIN parcels p ON a.tracking_number = p.tracking_number AND created_date <= attempt_date
QUALIFY row_number() OVER (
    PARTITION BY a.tracking_number, attempt_date
    ORDER BY created_date DESC, destination_lat DESC, destination_lon DESC
) = 1
