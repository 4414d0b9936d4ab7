WITH errors AS (
    SELECT site_id, prediction_date, model_version, abs(error) AS miss
    FROM $predictions_and_outcomes
    WHERE fill_rate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, prediction_date, model_version
        ORDER BY prediction_timestamp DESC NULLS LAST, predicted_fill_rate DESC
    ) = 1
)
SELECT challenger.model_version AS challenger_version, champion.model_version AS champion_version,
    count(*) AS case_count, avg(champion.miss) AS champion_mae, avg(challenger.miss) AS challenger_mae,
    count(*) FILTER (champion.miss - challenger.miss > 1e-9) AS challenger_wins,
    count(*) FILTER (challenger.miss - champion.miss > 1e-9) AS champion_wins
FROM errors champion
JOIN errors challenger USING (site_id, prediction_date)
WHERE challenger.model_version <> champion.model_version AND champion.model_version = (
    SELECT version_name FROM artifact_versions
    WHERE artifact_kind = 'model' AND artifact_name = 'capacity_model'
    ORDER BY is_default DESC, created_on DESC, artifact_id DESC
    LIMIT 1
)
GROUP BY ALL
