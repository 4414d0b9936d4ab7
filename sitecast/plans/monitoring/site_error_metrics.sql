SELECT site_id, count(*) AS predictions_evaluated, count(DISTINCT prediction_date) AS days_evaluated,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, max(abs(error)) AS max_abs_error
FROM $predictions_with_actuals
GROUP BY site_id
