WITH counted AS $daily_occupancy, open_days AS (
    SELECT batch_date FROM ingest_log WHERE phase = 'morning'
    EXCEPT SELECT batch_date FROM ingest_log WHERE phase = 'evening'
)
SELECT batch_date,
    (SELECT count(*) FROM occupancy WHERE occupancy_date = batch_date) AS replaced_rows,
    (SELECT count(*) FROM counted WHERE occupancy_date = batch_date) AS occupancy_rows,
    (SELECT coalesce(sum(daily_deliveries), 0)::BIGINT FROM counted WHERE occupancy_date = batch_date)
        AS deliveries,
    (
        SELECT count(coalesce(actual_fill_rate, fill_rate))
        FROM predictions p
        LEFT JOIN counted o ON o.site_id = p.site_id AND occupancy_date = prediction_date
        WHERE prediction_date = batch_date
    ) AS predictions_with_actual
FROM open_days
WHERE batch_date IN (SELECT attempt_date FROM delivery_attempts)
