SELECT prediction_date, model_version, count(*) AS total_predictions, count(*) AS predictions_with_actuals,
    avg(prediction_error) AS mean_error, avg(abs(prediction_error)) AS mean_absolute_error,
    sqrt(avg(pow(prediction_error, 2))) AS rmse,
    min(prediction_error) AS min_error, max(prediction_error) AS max_error,
    count(*) FILTER (prediction_error > 0) AS over_predictions,
    count(*) FILTER (prediction_error < 0) AS under_predictions
FROM predictions
WHERE actual_fill_rate IS NOT NULL
GROUP BY ALL
