SELECT prediction_id, site_id, site_name, site_type, prediction_date, predicted_fill_rate, capacity,
    round(predicted_fill_rate * capacity)::BIGINT AS predicted_occupancy, model_version, prediction_timestamp
FROM predictions
JOIN sites USING (site_id)
WHERE predicted_fill_rate > 0.85e0 AND actual_fill_rate IS NULL
