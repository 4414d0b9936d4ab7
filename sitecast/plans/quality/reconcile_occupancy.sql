SELECT site_id, occupancy_date, r.daily_deliveries AS reported_deliveries, o.daily_deliveries AS own_deliveries,
    r.fill_rate - coalesce(o.fill_rate, 0) AS fill_rate_gap,
    CASE
        WHEN o.daily_deliveries > r.daily_deliveries THEN 'REPORT_TOO_LOW'
        WHEN r.daily_deliveries IS NOT NULL THEN 'CONSISTENT'
        WHEN occupancy_date IN (
            SELECT batch_date FROM ingest_log WHERE phase = 'morning'
            EXCEPT
            SELECT batch_date FROM ingest_log WHERE phase = 'evening'
        ) THEN 'REPORT_AWAITED'
        ELSE 'REPORT_MISSING'
    END AS finding
FROM $settled_occupancy r
FULL JOIN $daily_occupancy o USING (site_id, occupancy_date)
