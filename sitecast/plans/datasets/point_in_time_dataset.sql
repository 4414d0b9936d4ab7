SELECT l.*, h.feature_date AS known_on, h.* EXCLUDE (site_id, feature_date, updated_at)
FROM $distinct_labels l
ASOF LEFT JOIN $historical_features h ON l.site_id = h.site_id AND l.feature_date > h.feature_date
