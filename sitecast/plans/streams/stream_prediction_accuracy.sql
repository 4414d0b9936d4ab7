SELECT prediction_date, model_version, count(*) AS predictions_evaluated, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error
FROM $predictions_with_actuals
GROUP BY ALL
