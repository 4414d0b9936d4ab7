-- From each artifact to its direct inputs. An artifact is the list of its kind, name and version.
SELECT [artifact_kind, artifact_name, version_name] AS node,
    [entry.artifact_kind, entry.artifact_name, entry.version_name] AS source
FROM (SELECT *, unnest(built_from) AS entry FROM artifact_versions)
WHERE list_count(source) = 3
