WITH cases AS (
    SELECT *, (
        SELECT avg(o.fill_rate) FROM $settled_occupancy o
        WHERE o.site_id = p.site_id AND prediction_date - occupancy_date BETWEEN 1 AND 7
    ) AS baseline
    FROM $predictions_with_actuals p
)
SELECT model_version, site_type, count(*) AS case_count, avg(abs(error)) AS model_mae,
    avg(abs(baseline - fill_rate)) AS baseline_mae,
    CASE WHEN baseline_mae >= 1e-12 THEN model_mae / baseline_mae END AS mae_ratio
FROM cases
JOIN sites USING (site_id)
WHERE baseline IS NOT NULL
GROUP BY model_version, site_type
