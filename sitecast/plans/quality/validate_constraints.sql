WITH checks (check_name, checked_rows, violations) AS (
    SELECT 'sites_key', count(*), count(*) - count(DISTINCT site_id) FROM sites
    UNION ALL SELECT 'parcels_key', count(*), count(*) - count(DISTINCT tracking_number) FROM parcels
    UNION ALL SELECT 'attempts_key', count(*), count(*) - count(DISTINCT attempt_id) FROM delivery_attempts
    UNION ALL
    SELECT 'occupancy_key', count(*), count(*) - count(DISTINCT (site_id, occupancy_date)) FROM occupancy
    UNION ALL SELECT 'predictions_id', count(*), count(*) - count(DISTINCT prediction_id) FROM predictions
    UNION ALL
    SELECT 'predictions_key', count(*), count(*) - count(DISTINCT (site_id, prediction_date, model_version))
    FROM predictions
    UNION ALL SELECT 'log_key', count(*), count(*) - count(DISTINCT (batch_date, phase)) FROM ingest_log
    UNION ALL
    SELECT 'attempts_parcel', count(*),
        count(*) FILTER (tracking_number NOT IN (SELECT tracking_number FROM parcels))
    FROM delivery_attempts
    UNION ALL
    SELECT 'attempts_site', count(*), count(site_id) FILTER (site_id NOT IN (SELECT site_id FROM sites))
    FROM delivery_attempts
    UNION ALL
    SELECT 'occupancy_site', count(*), count(*) FILTER (site_id NOT IN (SELECT site_id FROM sites))
    FROM occupancy
    UNION ALL
    SELECT 'predictions_site', count(*), count(*) FILTER (site_id NOT IN (SELECT site_id FROM sites))
    FROM predictions
)
SELECT *, violations = 0 AS passed
FROM checks
