SELECT * EXCLUDE (updated_at)
FROM (SELECT site_id, (SELECT min(pending_date) FROM $pending_dates) AS feature_date FROM sites)
LEFT JOIN $historical_features USING (site_id, feature_date)
LEFT JOIN $temporal_features USING (site_id, feature_date)
LEFT JOIN $geospatial_features USING (site_id, feature_date)
WHERE feature_date IS NOT NULL
