SELECT delivery_status AS final_status, count(*) AS parcel_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM $stream_parcel_status
GROUP BY delivery_status
