SELECT site_id, (dayofweek(occupancy_date) + 1)::INT AS day_of_week, count(*) AS days_reported,
    avg(fill_rate) AS avg_fill_rate_by_dow, stddev_samp(fill_rate) AS stddev_fill_rate_by_dow
FROM $settled_occupancy
WHERE occupancy_date >= DATE '2024-07-01'
GROUP BY ALL
