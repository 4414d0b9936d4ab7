SELECT site_id, prediction_date, model_version, predicted_fill_rate, fill_rate, error
FROM $predictions_and_outcomes
WHERE fill_rate IS NOT NULL
