WITH marked AS (
    SELECT *, actual_fill_rate IS NULL AS waited,
        prediction_date IN (SELECT batch_date FROM ingest_log WHERE phase = 'evening') AS is_closed,
        actual_fill_rate IS NULL AND predicted_fill_rate > 0.85e0 AND site_id IN (SELECT site_id FROM sites) AS alerted
    FROM $predictions_and_outcomes
), settled AS (
    SELECT *, coalesce(actual_fill_rate, fill_rate, if(is_closed, 0e0, NULL)) AS actual
    FROM marked
)
SELECT prediction_date, model_version,
    count(*) FILTER (waited AND fill_rate IS NOT NULL) AS filled_from_report,
    count(*) FILTER (waited AND fill_rate IS NULL AND is_closed) AS filled_as_empty,
    count(*) FILTER (actual IS NULL) AS still_missing,
    count(*) FILTER (alerted AND actual > 0.85e0) AS alerts_confirmed,
    count(*) FILTER (alerted AND actual <= 0.85e0) AS alerts_dismissed,
    count(*) FILTER (alerted AND actual IS NULL) AS alerts_still_open,
    avg(abs(predicted_fill_rate - actual)) AS mae
FROM settled
GROUP BY prediction_date, model_version
