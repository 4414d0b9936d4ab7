-- One report per site and day: the latest loaded, then the highest.
SELECT *
FROM occupancy
QUALIFY row_number() OVER (
    PARTITION BY site_id, occupancy_date
    ORDER BY created_at DESC NULLS LAST, fill_rate DESC, daily_deliveries DESC
) = 1
