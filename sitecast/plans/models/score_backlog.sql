WITH spine AS (
    SELECT site_id, unnest((SELECT list(pending_date) FROM $pending_dates)) AS prediction_date FROM sites
)
SELECT s.site_id, prediction_date, least(1, greatest(0, coalesce(fill_rate, 0))) AS predicted_fill_rate,
    'last_value' AS model_version, predicted_fill_rate > 0.85e0 AS is_alert
FROM spine s
ASOF LEFT JOIN $settled_occupancy o ON s.site_id = o.site_id AND prediction_date > occupancy_date
