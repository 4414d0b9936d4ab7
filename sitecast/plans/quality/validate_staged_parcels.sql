WITH checked AS (
    SELECT *, '-?[0-9]{1,18}(\.[0-9]+)?' AS number, CASE
        WHEN (length(tracking_number) <= 50) IS NOT TRUE THEN 'tracking_number'
        WHEN regexp_full_match(destination_lat, number) IS NOT TRUE THEN 'destination_lat'
        WHEN regexp_full_match(destination_lon, number) IS NOT TRUE THEN 'destination_lon'
        WHEN length(destination_address) > 500 THEN 'destination_address'
        WHEN (length(parcel_size) <= 10) IS NOT TRUE THEN 'parcel_size'
        WHEN regexp_full_match(weight_kg, number) IS NOT TRUE THEN 'weight_kg'
        WHEN (length(created_date) = 10 AND try_cast(created_date AS DATE)::VARCHAR = created_date) IS NOT TRUE
            THEN 'created_date'
    END AS failed_column
    FROM staged_parcels
)
SELECT staged_id, checked.failed_column, valid.tracking_number,
    try_cast(valid.destination_lat AS DOUBLE) AS destination_lat,
    try_cast(valid.destination_lon AS DOUBLE) AS destination_lon,
    valid.destination_address, valid.parcel_size,
    try_cast(valid.weight_kg AS DOUBLE) AS weight_kg,
    try_cast(valid.created_date AS DATE) AS created_date
FROM checked
LEFT JOIN (SELECT * FROM checked WHERE failed_column IS NULL) valid USING (staged_id)
