WITH presets (preset, train, validation, test) AS (
    VALUES ('base', 60, 15, 15), ('dev', 30, 7, 7), ('staging', 75, 20, 20), ('prod', 90, 20, 20)
), test_ends AS (
    SELECT *, (SELECT max(occupancy_date) FROM occupancy) - horizon AS test_end
    FROM (SELECT *, unnest([0, 1]) AS horizon FROM presets)
), splits (preset, horizon, split_name, length, end_date) AS (
    SELECT preset, horizon, 'test', test, test_end FROM test_ends
    UNION ALL SELECT preset, horizon, 'validation', validation, test_end - test - horizon FROM test_ends
    UNION ALL SELECT preset, horizon, 'train', train, test_end - test - validation - 2 * horizon FROM test_ends
)
SELECT preset, horizon, split_name, end_date - length AS start_date, end_date,
    (SELECT count(*) FROM $distinct_labels WHERE feature_date BETWEEN end_date - length AND end_date) AS row_count
FROM splits
WHERE end_date IS NOT NULL
