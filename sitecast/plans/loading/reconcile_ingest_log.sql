WITH claims AS (
    SELECT batch_date, phase, arg_max(records_added, log_id) AS records_added
    FROM ingest_log
    WHERE phase IN ('morning', 'evening')
    GROUP BY ALL
), facts AS (
    SELECT 'morning' AS phase, created_date AS batch_date, created_at FROM parcels
    UNION ALL SELECT 'morning', attempt_date, created_at FROM delivery_attempts
    UNION ALL SELECT 'evening', occupancy_date, created_at FROM occupancy
)
SELECT batch_date, phase, records_added,
    count(facts.phase) AS stored_rows,
    count(*) FILTER (created_at::DATE > batch_date) AS late_rows,
    stored_rows - records_added AS difference,
    stored_rows = records_added AS counts_match
FROM claims
LEFT JOIN facts USING (batch_date, phase)
GROUP BY batch_date, phase, records_added
