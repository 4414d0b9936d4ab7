WITH dataset AS (
    SELECT *, max(feature_date) OVER () - feature_date AS age FROM $training_dataset
), splits (split_name, suffix, newest, oldest) AS (
    VALUES ('full', '', 0, NULL), ('train', '_train', 30, 90), ('validation', '_validation', 15, 30),
        ('test', '_test', 0, 15)
)
SELECT split_name,
    (SELECT strftime(coalesce(max(created_at), '1970-01-01'), 'v%Y%m%d_%H%M%S') FROM occupancy) || suffix
        AS dataset_version,
    count(site_id) AS row_count,
    min(feature_date) AS first_date,
    max(feature_date) AS last_date,
    avg(fill_rate) AS avg_fill_rate,
    avg(fill_rate_7d_avg) AS avg_7d_feature,
    sum(daily_parcel_demand)::BIGINT AS total_demand
FROM splits
LEFT JOIN dataset ON age BETWEEN newest AND coalesce(oldest, age)
GROUP BY split_name, suffix
