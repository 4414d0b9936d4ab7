SELECT site_id, occupancy_date AS feature_date, occupancy_date AS updated_at,
    (dayofweek(occupancy_date) + 1)::INT AS day_of_week,
    day(occupancy_date)::INT AS day_of_month,
    month(occupancy_date)::INT AS month,
    quarter(occupancy_date)::INT AS quarter,
    if(isodow(occupancy_date) >= 6, 1, 0) AS is_weekend,
    if(month(occupancy_date + 3) <> month(occupancy_date), 1, 0) AS is_month_end,
    avg(fill_rate) OVER same_weekday AS avg_fill_rate_by_dow,
    stddev_samp(fill_rate) OVER same_weekday AS stddev_fill_rate_by_dow
FROM $settled_occupancy
WHERE occupancy_date >= DATE '2024-07-01'
WINDOW same_weekday AS (PARTITION BY site_id, dayofweek(occupancy_date))
