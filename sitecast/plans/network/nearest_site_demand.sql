WITH nearest AS (
    SELECT site_id, capacity, created_date, $great_circle_metres AS distance_m
    FROM (SELECT *, row_number() OVER () AS row_id, destination_lat AS lat, destination_lon AS lon FROM parcels)
    JOIN sites ON $great_circle_metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance_m, site_id) = 1
)
SELECT site_id, created_date, count(*) AS parcel_demand, avg(distance_m) AS avg_distance_m,
    CASE WHEN capacity > 0 THEN count(*) / capacity END AS demand_per_capacity
FROM nearest
GROUP BY site_id, created_date, capacity
