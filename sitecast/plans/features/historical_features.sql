SELECT site_id, occupancy_date AS feature_date, occupancy_date AS updated_at, daily_deliveries,
    avg(fill_rate) OVER last_7 AS fill_rate_7d_avg,
    avg(fill_rate) OVER last_30 AS fill_rate_30d_avg,
    stddev_samp(fill_rate) OVER last_7 AS fill_rate_7d_stddev,
    fill_rate - lag(fill_rate, 1) OVER by_day AS fill_rate_1d_change,
    fill_rate - lag(fill_rate, 7) OVER by_day AS fill_rate_7d_change,
    if(lag(fill_rate) OVER by_day >= 0.8e0, 1, 0) AS is_high_capacity,
    if(lag(fill_rate) OVER by_day >= 1, 1, 0) AS is_over_capacity
FROM $settled_occupancy
WHERE occupancy_date >= DATE '2024-07-01'
WINDOW by_day AS (PARTITION BY site_id ORDER BY occupancy_date),
    last_7 AS (PARTITION BY site_id ORDER BY occupancy_date ROWS 6 PRECEDING),
    last_30 AS (PARTITION BY site_id ORDER BY occupancy_date ROWS 29 PRECEDING)
