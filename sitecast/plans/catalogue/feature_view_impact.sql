WITH RECURSIVE artifacts AS (
    SELECT *, [artifact_kind, artifact_name, version_name] AS node, (
        SELECT count(*) FROM predictions
        WHERE artifact_kind = 'model' AND artifact_name = 'capacity_model' AND model_version = version_name
    ) AS made
    FROM artifact_versions
), downstream (view_name, view_version, node) AS (
    SELECT artifact_name, version_name, node FROM artifacts WHERE artifact_kind = 'feature_view'
    UNION
    SELECT view_name, view_version, link.node
    FROM downstream JOIN $artifact_links link ON link.source = downstream.node
)
SELECT view_name, view_version,
    count(*) FILTER (artifact_kind = 'dataset') AS datasets,
    count(*) FILTER (artifact_kind = 'model') AS models,
    bool_or(artifact_kind = 'model' AND is_default) AS feeds_promoted_model,
    sum(made)::BIGINT AS prediction_rows
FROM downstream
JOIN artifacts USING (node)
GROUP BY ALL
