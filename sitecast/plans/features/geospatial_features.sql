SELECT site_id, feature_date, feature_date AS updated_at, num_nearby_competing_sites,
    total_nearby_site_capacity, daily_parcel_demand,
    daily_parcel_demand / (total_nearby_site_capacity + 1e-9) AS demand_capacity_ratio
FROM $daily_parcel_demand
JOIN $neighbor_stats USING (site_id)
