WITH reports AS (
    SELECT *, coalesce(created_at > max(created_at) OVER () - INTERVAL 168 HOUR, false) AS is_fresh
    FROM occupancy
)
SELECT site_id, feature_date,
    if(EXISTS (
        FROM reports r WHERE NOT is_fresh AND r.site_id = h.site_id AND occupancy_date = feature_date
    ), 'UPDATE', 'INSERT') AS change_type,
    h.* EXCLUDE (site_id, feature_date, updated_at)
FROM $historical_features h
WHERE EXISTS (
    FROM reports r
    WHERE is_fresh AND r.site_id = h.site_id AND occupancy_date BETWEEN DATE '2024-07-01' AND feature_date
)
