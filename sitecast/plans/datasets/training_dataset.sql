SELECT * EXCLUDE (updated_at)
FROM $distinct_labels
LEFT JOIN $historical_features USING (site_id, feature_date)
LEFT JOIN $temporal_features USING (site_id, feature_date)
LEFT JOIN $geospatial_features USING (site_id, feature_date)
