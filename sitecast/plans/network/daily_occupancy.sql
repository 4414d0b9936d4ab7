SELECT site_id, attempt_date AS occupancy_date, count(*) AS daily_deliveries, count(*) / capacity AS fill_rate
FROM delivery_attempts
JOIN sites USING (site_id)
WHERE delivery_status = 'DELIVERED_TO_SITE' AND capacity > 0
GROUP BY site_id, attempt_date, capacity
