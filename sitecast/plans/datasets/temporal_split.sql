SELECT split_name, site_id, feature_date AS occupancy_date, fill_rate
FROM (SELECT *, max(feature_date) OVER () - feature_date AS age FROM $distinct_labels)
JOIN (VALUES ('train', 43, 133), ('validation', 22, 42), ('test', 1, 21)) splits (split_name, newest, oldest)
    ON age BETWEEN newest AND oldest
