WITH span AS (
    SELECT site_id, (SELECT max(occupancy_date) + 1 FROM occupancy) AS last_day FROM sites
), every_day AS (
    SELECT site_id, unnest(generate_series(DATE '2024-07-01', last_day, INTERVAL 1 DAY))::DATE AS occupancy_date
    FROM span
), panel AS (
    SELECT site_id, occupancy_date AS feature_date, coalesce(daily_deliveries, 0) AS deliveries,
        coalesce(fill_rate, 0) AS rate
    FROM every_day
    LEFT JOIN $settled_occupancy USING (site_id, occupancy_date)
)
SELECT site_id, feature_date,
    lag(deliveries) OVER by_day AS prev_deliveries,
    avg(rate) OVER last_7 AS fill_rate_7d_avg,
    avg(rate) OVER last_30 AS fill_rate_30d_avg,
    stddev_samp(rate) OVER last_7 AS fill_rate_7d_stddev,
    lag(rate) OVER by_day - lag(rate, 2) OVER by_day AS fill_rate_1d_change,
    lag(rate) OVER by_day - lag(rate, 8) OVER by_day AS fill_rate_7d_change,
    if(lag(rate) OVER by_day >= 0.8e0, 1, 0) AS is_high_capacity,
    if(lag(rate) OVER by_day >= 1, 1, 0) AS is_over_capacity,
    avg(rate) OVER earlier_weekdays AS avg_fill_rate_by_dow,
    stddev_samp(rate) OVER earlier_weekdays AS stddev_fill_rate_by_dow
FROM panel
WINDOW by_day AS (PARTITION BY site_id ORDER BY feature_date),
    last_7 AS (PARTITION BY site_id ORDER BY feature_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_30 AS (PARTITION BY site_id ORDER BY feature_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
    earlier_weekdays AS (
        PARTITION BY site_id, dayofweek(feature_date)
        ORDER BY feature_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
