SELECT count(*) AS row_count, min(fill_rate) AS min_fill_rate, max(fill_rate) AS max_fill_rate,
    avg(fill_rate) AS avg_fill_rate, avg(daily_deliveries) AS avg_daily_deliveries,
    max(daily_deliveries) AS max_daily_deliveries
FROM occupancy
