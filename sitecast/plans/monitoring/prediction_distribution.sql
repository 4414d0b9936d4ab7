SELECT prediction_date, count(*) AS num_predictions, avg(predicted_fill_rate) AS avg_predicted,
    stddev_samp(predicted_fill_rate) AS std_predicted
FROM predictions
GROUP BY ALL
