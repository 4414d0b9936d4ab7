WITH versions AS (
    SELECT *, CASE WHEN regexp_full_match(version_name, '[0-9]{1,9}(\.[0-9]{1,9})*')
        THEN try_cast(string_split(version_name, '.') AS INT[]) END AS numbers
    FROM artifact_versions
    WHERE artifact_kind IN ('model', 'feature_view')
), choices AS (
    SELECT artifact_kind, artifact_name,
        last(version_name ORDER BY created_on, artifact_id) AS newest,
        last(version_name ORDER BY created_on, artifact_id)
            FILTER (artifact_kind = 'model' AND is_default) AS promoted,
        last(version_name ORDER BY numbers, created_on, artifact_id)
            FILTER (artifact_kind = 'feature_view' AND numbers IS NOT NULL) AS highest
    FROM versions
    GROUP BY ALL
)
SELECT artifact_kind, artifact_name, coalesce(promoted, highest, newest) AS chosen_version,
    CASE WHEN promoted IS NOT NULL THEN 'PROMOTED' WHEN highest IS NOT NULL THEN 'HIGHEST' ELSE 'NEWEST' END
        AS chosen_by,
    newest AS newest_version
FROM choices
