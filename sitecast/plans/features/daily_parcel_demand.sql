SELECT site_id, created_date AS feature_date, count(*) AS daily_parcel_demand
FROM $radius_join
GROUP BY ALL
