WITH versions AS (
    SELECT model_version,
        round(max(mse::DECIMAL(38, 12)) FILTER (split_name = 'validation'), 4)::DOUBLE AS val_mean_squared,
        round(max(mse::DECIMAL(38, 12)) FILTER (split_name = 'test'), 4)::DOUBLE AS test_mean_squared
    FROM $regression_metrics
    GROUP BY model_version
)
SELECT model_version, environment, threshold, val_mean_squared, test_mean_squared,
    if(test_mean_squared <= threshold, 'promote_model', 'send_alert') AS decision
FROM (SELECT *, unnest(['base', 'prod']) AS environment, unnest([0.7e0, 0.65e0]) AS threshold FROM versions)
WHERE test_mean_squared IS NOT NULL
