WITH staged AS (
    SELECT batch_date, failed_column, true AS is_parcel
    FROM staged_parcels JOIN $validate_staged_parcels USING (staged_id)
    UNION ALL
    SELECT batch_date, failed_column, false
    FROM staged_attempts JOIN $validate_staged_attempts USING (staged_id)
), batches AS (
    SELECT *, batch_date NOT IN (SELECT batch_date FROM ingest_log WHERE phase = 'morning') AS is_new
    FROM staged
)
SELECT batch_date, if(is_new, 'LOADED', 'SKIPPED') AS outcome,
    count(*) FILTER (is_new AND failed_column IS NULL AND is_parcel) AS parcels_loaded,
    count(*) FILTER (is_new AND failed_column IS NULL AND NOT is_parcel) AS attempts_loaded,
    count(*) FILTER (is_new AND failed_column IS NOT NULL) AS rows_rejected,
    count(*) FILTER (is_new AND failed_column IS NULL) AS records_added
FROM batches
GROUP BY batch_date, is_new
