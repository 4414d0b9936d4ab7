SELECT prediction_date, model_version, predictions_with_actuals, mean_absolute_error AS mae, rmse,
    count(DISTINCT prediction_date) OVER () AS total_days,
    avg(mean_absolute_error) OVER () AS avg_mae,
    avg(rmse) OVER () AS avg_rmse
FROM $inference_metrics
ORDER BY prediction_date DESC, model_version
LIMIT 10
