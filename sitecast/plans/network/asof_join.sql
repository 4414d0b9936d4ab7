SELECT attempt_id, a.site_id, attempt_date, occupancy_date, daily_deliveries, fill_rate,
    (attempt_date - occupancy_date)::INT AS age_days
FROM delivery_attempts a
ASOF LEFT JOIN $settled_occupancy o ON a.site_id = o.site_id AND attempt_date >= occupancy_date
