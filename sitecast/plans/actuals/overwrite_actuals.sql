SELECT site_id, prediction_date, model_version, predicted_fill_rate,
    p.actual_fill_rate AS old_actual_fill_rate, fill_rate AS actual_fill_rate, error AS prediction_error
FROM $predictions_and_outcomes p
WHERE fill_rate IS NOT NULL AND fill_rate IS DISTINCT FROM p.actual_fill_rate
