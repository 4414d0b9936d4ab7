WITH new_days AS (
    SELECT batch_date, records_added FROM $morning_load WHERE outcome = 'LOADED'
), attempts_at_close AS (
    -- What a day's close sees: stored attempts, and those of the batches loaded up to that day.
    SELECT * FROM (
        SELECT attempt_date, site_id, delivery_status FROM delivery_attempts
        UNION ALL
        SELECT v.attempt_date, v.site_id, v.delivery_status
        FROM staged_attempts JOIN $validate_staged_attempts v USING (staged_id) JOIN new_days USING (batch_date)
        WHERE batch_date <= v.attempt_date
    )
    WHERE attempt_date IN (SELECT batch_date FROM new_days)
), written AS (
    SELECT site_id, attempt_date AS occupancy_date, count(*) / capacity AS fill_rate
    FROM attempts_at_close JOIN sites USING (site_id)
    WHERE delivery_status = 'DELIVERED_TO_SITE' AND capacity > 0
    GROUP BY site_id, attempt_date, capacity
), reports AS (
    SELECT * FROM occupancy WHERE occupancy_date NOT IN (SELECT attempt_date FROM attempts_at_close)
    UNION ALL BY NAME SELECT * FROM written
), made AS (
    SELECT site_id, batch_date AS prediction_date, least(1, greatest(0, (
        SELECT fill_rate FROM reports r
        WHERE r.site_id = s.site_id AND occupancy_date < batch_date
        ORDER BY occupancy_date DESC, created_at DESC NULLS LAST, fill_rate DESC
        LIMIT 1
    ))) AS predicted_fill_rate
    FROM (SELECT site_id, unnest((SELECT list(batch_date) FROM new_days)) AS batch_date FROM sites) s
    WHERE batch_date NOT IN (SELECT prediction_date FROM predictions)
), evaluated AS (
    SELECT prediction_date AS batch_date, predicted_fill_rate, fill_rate
    FROM (SELECT * FROM predictions UNION ALL BY NAME SELECT * FROM made) p
    JOIN written w ON w.site_id = p.site_id AND occupancy_date = prediction_date
)
SELECT batch_date, records_added,
    (SELECT count(*) FROM made WHERE prediction_date = batch_date) AS predictions_made,
    (SELECT count(*) FROM reports WHERE occupancy_date = batch_date) AS occupancy_rows,
    count(fill_rate) AS predictions_evaluated,
    avg(abs(predicted_fill_rate - fill_rate)) AS mae,
    count(*) FILTER (predicted_fill_rate > 0.85e0) AS total_alerts,
    count(*) FILTER (predicted_fill_rate > 0.85e0 AND fill_rate > 0.85e0) AS correct_alerts
FROM new_days
LEFT JOIN evaluated USING (batch_date)
GROUP BY batch_date, records_added
