SELECT batch_date AS pending_date, (row_number() OVER (ORDER BY batch_date))::INT AS queue_position
FROM (SELECT DISTINCT batch_date FROM ingest_log WHERE phase = 'morning')
WHERE NOT EXISTS (FROM predictions WHERE prediction_date = batch_date)
