SELECT prediction_date, count(*) AS predictions_evaluated, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error,
    count(*) FILTER (predicted_fill_rate > 0.85e0) AS total_alerts,
    count(*) FILTER (predicted_fill_rate > 0.85e0 AND fill_rate > 0.85e0) AS correct_alerts,
    100 * correct_alerts / nullif(total_alerts, 0) AS alert_precision_pct,
    CASE WHEN mae < 0.1e0 THEN 'excellent' WHEN mae < 0.2e0 THEN 'good' ELSE 'retrain' END AS rating
FROM $predictions_with_actuals
GROUP BY prediction_date
ORDER BY prediction_date DESC
LIMIT 1
