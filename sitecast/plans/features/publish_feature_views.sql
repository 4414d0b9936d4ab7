WITH view_rows AS (
    SELECT 'historical_features' AS name, site_id, feature_date FROM $historical_features
    UNION ALL SELECT 'temporal_features', site_id, feature_date FROM $temporal_features
    UNION ALL SELECT 'geospatial_features', site_id, feature_date FROM $geospatial_features
), deployments (deployment, view_name, version_name, outcome) AS (
    VALUES
        ('base', 'historical_features', '1.0', 'CREATED'),
        ('base', 'temporal_features', '1.0', 'CREATED'),
        ('base', 'geospatial_features', '1.0', 'CREATED'),
        ('staging', 'historical_features', '1.1', 'CREATED'),
        ('staging', 'temporal_features', '1.0', 'KEPT'),
        ('staging', 'geospatial_features', '1.0', 'KEPT'),
        ('dev', 'historical_features', '1.2', 'CREATED'),
        ('dev', 'temporal_features', '1.0', 'DISABLED'),
        ('dev', 'geospatial_features', '1.0', 'OVERWRITTEN')
)
SELECT deployment, view_name, version_name, outcome,
    if(outcome = 'DISABLED', NULL, count(site_id)) AS row_count,
    if(outcome = 'DISABLED', NULL, count(DISTINCT site_id)) AS site_count,
    min(feature_date) AS first_date,
    max(feature_date) AS last_date
FROM deployments
LEFT JOIN view_rows ON name = if(outcome = 'DISABLED', NULL, view_name)
GROUP BY deployment, view_name, version_name, outcome
