WITH candidates AS (
    SELECT *
    FROM $usable_sites
    QUALIFY radius_km = min(radius_km) OVER (PARTITION BY tracking_number, attempt_date)
)
SELECT tracking_number, attempt_date, site_id, raw_weight,
    coalesce(raw_weight / nullif(sum(raw_weight) OVER request, 0), 1 / count(*) OVER request) AS weight
FROM candidates
WINDOW request AS (PARTITION BY tracking_number, attempt_date)
