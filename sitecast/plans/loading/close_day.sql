SELECT p.site_id, prediction_date, model_version, predicted_fill_rate, daily_deliveries,
    coalesce(p.actual_fill_rate, fill_rate) AS actual_fill_rate,
    if(p.actual_fill_rate IS NULL AND fill_rate IS NOT NULL, predicted_fill_rate - fill_rate, p.prediction_error)
        AS prediction_error
FROM predictions p
LEFT JOIN $daily_occupancy o ON o.site_id = p.site_id AND occupancy_date = prediction_date
WHERE prediction_date = (SELECT max(batch_date) FROM ingest_log WHERE phase = 'morning')
    AND prediction_date IN (SELECT attempt_date FROM delivery_attempts)
