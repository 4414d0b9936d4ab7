SELECT prediction_date, model_version, count(*) AS sites_predicted,
    count(*) FILTER (predicted_fill_rate > 0.85e0) AS high_risk_count
FROM predictions
WHERE prediction_date = (SELECT max(prediction_date) FROM predictions)
GROUP BY ALL
