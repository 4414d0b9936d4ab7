WITH RECURSIVE walks (model_version, node, depth) AS (
    SELECT DISTINCT model_version, ['model', 'capacity_model', model_version], 0 FROM predictions
    UNION
    SELECT model_version, source, depth + 1
    FROM walks JOIN $artifact_links USING (node)
    WHERE depth < (SELECT count(*) FROM artifact_versions)
), reached AS (
    SELECT model_version, node[1] AS artifact_kind, node[2] AS artifact_name, node[3] AS version_name,
        min(depth) AS depth
    FROM walks
    GROUP BY ALL
)
SELECT reached.*, artifact_id IS NOT NULL AS is_registered, count(*) AS prediction_rows,
    min(prediction_date) AS first_date, max(prediction_date) AS last_date
FROM reached
JOIN predictions USING (model_version)
LEFT JOIN artifact_versions USING (artifact_kind, artifact_name, version_name)
GROUP BY ALL
