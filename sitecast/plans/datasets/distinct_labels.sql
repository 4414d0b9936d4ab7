SELECT DISTINCT site_id, occupancy_date AS feature_date, fill_rate
FROM occupancy
