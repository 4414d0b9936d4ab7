WITH features (feature_name, edges) AS (
    VALUES ('fill_rate', [0.2e0, 0.4e0, 0.6e0, 0.8e0, 1e0]), ('daily_deliveries', [5, 10, 20, 40, 80]),
        ('daily_parcel_demand', [2, 4, 8, 16, 32])
), observed (feature_name, observed_on, value) AS (
    SELECT 'fill_rate', occupancy_date, fill_rate FROM $settled_occupancy
    UNION ALL SELECT 'daily_deliveries', occupancy_date, daily_deliveries FROM $settled_occupancy
    UNION ALL SELECT 'daily_parcel_demand', feature_date, daily_parcel_demand FROM $daily_parcel_demand
), binned AS (
    SELECT feature_name, len([edge FOR edge IN edges IF edge <= value]) AS bin,
        (SELECT max(occupancy_date) FROM occupancy) - observed_on AS age
    FROM observed JOIN features USING (feature_name)
), counts AS (
    SELECT feature_name, count(*) FILTER (age BETWEEN 30 AND 90) AS before,
        count(*) FILTER (age BETWEEN 0 AND 15) AS after
    FROM (SELECT feature_name, unnest(range(6)) AS bin FROM features)
    LEFT JOIN binned USING (feature_name, bin)
    GROUP BY feature_name, bin
), shares AS (
    SELECT *, (after + 0.5e0) / (sum(after) OVER feature + 3) AS p,
        (before + 0.5e0) / (sum(before) OVER feature + 3) AS q
    FROM counts
    WINDOW feature AS (PARTITION BY feature_name)
)
SELECT feature_name, sum(before)::BIGINT AS baseline_rows, sum(after)::BIGINT AS current_rows,
    sum((p - q) * ln(p / q)) AS psi, psi > 0.2e0 AS is_drifted
FROM shares
GROUP BY feature_name
