WITH cases AS (
    SELECT model_version, threshold_pct, predicted_fill_rate > threshold_pct / 100 AS alerted,
        coalesce(fill_rate, 0) > threshold_pct / 100 AS ran_full
    FROM (SELECT *, unnest([80, 85, 90]) AS threshold_pct FROM $predictions_and_outcomes)
    WHERE prediction_date IN (SELECT batch_date FROM ingest_log WHERE phase = 'evening')
)
SELECT model_version, threshold_pct, count(*) AS predictions_evaluated,
    count(*) FILTER (alerted) AS total_alerts,
    count(*) FILTER (alerted AND ran_full) AS correct_alerts,
    count(*) FILTER (NOT alerted AND ran_full) AS missed_alerts,
    100 * correct_alerts / nullif(total_alerts, 0) AS precision_pct,
    100 * correct_alerts / nullif(correct_alerts + missed_alerts, 0) AS recall_pct
FROM cases
GROUP BY model_version, threshold_pct
