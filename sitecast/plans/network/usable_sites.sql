-- Every site with room within 50 km of each request.
WITH pairs AS (
    SELECT tracking_number, attempt_date, s.site_id, site_type, capacity,
        coalesce(daily_deliveries, 0) AS taken,
        sqrt(pow(111 * (lat - latitude), 2) + pow(64 * (lon - longitude), 2)) AS distance_km
    FROM $redirection_requests
    JOIN sites s ON is_active AND capacity > 0 AND abs(lat - latitude) < 1
    LEFT JOIN $settled_occupancy o ON o.site_id = s.site_id AND occupancy_date = attempt_date
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT tracking_number, attempt_date, site_id,
    CASE WHEN distance_km <= 5 THEN 5 WHEN distance_km <= 10 THEN 10 ELSE 50 END AS radius_km,
    distance_km,
    capacity - taken AS free_places,
    exp(-distance_km / 2) * (1 - taken / capacity) * if(site_type = 'LOCKER', 1.2e0, 1) AS raw_weight
FROM pairs
WHERE distance_km <= 50 AND capacity > taken
