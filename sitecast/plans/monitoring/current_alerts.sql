SELECT site_id, site_name, site_type, prediction_date, model_version, predicted_fill_rate, capacity,
    round(predicted_fill_rate * capacity)::BIGINT AS predicted_occupancy
FROM predictions
JOIN sites USING (site_id)
WHERE predicted_fill_rate > 0.85e0
    AND prediction_date = (SELECT max(prediction_date) FROM predictions WHERE predicted_fill_rate > 0.85e0)
