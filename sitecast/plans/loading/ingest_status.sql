SELECT count(DISTINCT batch_date) AS total_days,
    max(batch_date) FILTER (phase = 'morning') AS last_morning_date,
    max(batch_date) FILTER (phase = 'evening') AS last_evening_date,
    coalesce((SELECT max(created_date) + 1 FROM parcels), last_morning_date + 1, DATE '2024-01-01') AS next_date,
    (SELECT count(*) FROM $pending_dates) AS pending_days,
    (SELECT min(pending_date) FROM $pending_dates) AS first_pending_date
FROM ingest_log
