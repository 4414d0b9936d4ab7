SELECT * EXCLUDE (raw_weight)
FROM $usable_sites
QUALIFY radius_km = min(radius_km) OVER (PARTITION BY tracking_number, attempt_date)
