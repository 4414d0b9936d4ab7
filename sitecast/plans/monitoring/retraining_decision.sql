WITH weekly AS (
    SELECT *, avg(abs(error)) OVER (
        PARTITION BY model_version ORDER BY prediction_date RANGE INTERVAL 6 DAY PRECEDING
    ) AS week_mae
    FROM $predictions_with_actuals
)
SELECT model_version, prediction_date, count(*) AS predictions_evaluated, avg(abs(error)) AS mae,
    max(week_mae) AS mae_7d,
    CASE WHEN round(mae_7d, 9) < 0.1e0 THEN 'excellent' WHEN round(mae_7d, 9) < 0.2e0 THEN 'good'
        ELSE 'retrain' END AS rating
FROM weekly
GROUP BY model_version, prediction_date
