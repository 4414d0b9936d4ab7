SELECT parcel_size, count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM parcels) AS share_pct,
    (SELECT count(DISTINCT tracking_number) FROM parcels) AS distinct_parcels,
    (SELECT min(created_date) FROM parcels) AS first_date,
    (SELECT max(created_date) FROM parcels) AS last_date,
    (SELECT min(weight_kg) FROM parcels) AS min_weight_kg,
    (SELECT max(weight_kg) FROM parcels) AS max_weight_kg,
    (SELECT avg(weight_kg) FROM parcels) AS avg_weight_kg
FROM parcels
GROUP BY parcel_size
