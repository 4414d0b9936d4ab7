SELECT here.site_id, there.site_id AS neighbor_id, $great_circle_metres AS distance_m,
    there.capacity AS neighbor_capacity
FROM (SELECT site_id, latitude AS lat, longitude AS lon FROM sites) here
JOIN sites there ON here.site_id <> there.site_id AND $great_circle_metres <= 1000
