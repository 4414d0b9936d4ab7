SELECT site_id, model_version, site_name, site_type, count(*) AS predictions_evaluated,
    avg(abs(error)) AS mae, count(*) FILTER (predicted_fill_rate > fill_rate) AS over_predictions
FROM (SELECT * FROM $predictions_with_actuals QUALIFY prediction_date >= max(prediction_date) OVER () - 6)
JOIN sites USING (site_id)
GROUP BY ALL
HAVING round(mae, 9) >= 0.2e0
