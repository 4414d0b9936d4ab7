WITH RECURSIVE artifacts AS (
    SELECT *, [artifact_kind, artifact_name, version_name] AS node,
        created_on < max(created_on) OVER () - INTERVAL 168 HOUR AS is_old
    FROM artifact_versions
), in_use (node) AS (
    SELECT node FROM artifacts WHERE artifact_kind = 'model' AND (is_default OR NOT is_old)
    UNION
    SELECT source FROM in_use JOIN $artifact_links USING (node) WHERE source[1] = 'dataset'
)
SELECT artifact_id, artifact_kind, artifact_name, version_name, created_on
FROM artifacts
ANTI JOIN in_use USING (node)
WHERE is_old AND artifact_kind IN ('model', 'dataset')
