-- The records that the staged scores add, without their ids, which are a hash.
SELECT site_id, prediction_date, output_score AS predicted_fill_rate, model_version,
    scored_at AS prediction_timestamp, NULL::DOUBLE AS actual_fill_rate, NULL::DOUBLE AS prediction_error
FROM staged_scores
ANTI JOIN predictions USING (site_id, prediction_date, model_version)
WHERE output_score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, prediction_date, model_version ORDER BY scored_at DESC, output_score DESC
) = 1
