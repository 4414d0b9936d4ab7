SELECT prediction_id, site_id, prediction_date, predicted_fill_rate, model_version,
    coalesce(p.actual_fill_rate, fill_rate) AS actual_fill_rate,
    if(p.actual_fill_rate IS NULL AND fill_rate IS NOT NULL, error, p.prediction_error) AS prediction_error
FROM $predictions_and_outcomes p
