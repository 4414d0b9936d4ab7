SELECT tracking_number, created_date, site_id, $great_circle_metres AS distance_m
FROM (SELECT *, destination_lat AS lat, destination_lon AS lon FROM parcels)
JOIN sites ON $great_circle_metres <= 1000
