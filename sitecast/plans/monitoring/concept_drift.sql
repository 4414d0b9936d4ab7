WITH reports AS $settled_occupancy, pairs AS (
    SELECT today.site_id, earlier.fill_rate AS x, today.fill_rate AS y,
        (SELECT max(occupancy_date) FROM occupancy) - today.occupancy_date AS age
    FROM reports today
    JOIN reports earlier ON earlier.site_id = today.site_id AND earlier.occupancy_date = today.occupancy_date - 7
)
SELECT site_type, period_name, count(*) AS pair_count, avg(x) AS avg_previous, avg(y) AS avg_fill_rate,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM pairs
JOIN sites USING (site_id)
JOIN (VALUES ('baseline', 30, 90), ('current', 0, 15)) periods (period_name, newest, oldest)
    ON age BETWEEN newest AND oldest
GROUP BY ALL
