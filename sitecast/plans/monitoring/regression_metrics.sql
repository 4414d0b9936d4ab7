SELECT model_version, split_name, count(*) AS row_count, avg(error * error) AS mse, sqrt(mse) AS rmse,
    avg(abs(error)) AS mae,
    CASE WHEN count(DISTINCT fill_rate) > 1 THEN 1 - mse / var_pop(fill_rate) END AS r2
FROM (SELECT *, (SELECT max(occupancy_date) FROM occupancy) - prediction_date AS age FROM $predictions_with_actuals)
JOIN (VALUES ('validation', 15, 30), ('test', 0, 15)) splits (split_name, newest, oldest)
    ON age BETWEEN newest AND oldest
GROUP BY model_version, split_name
