WITH compared AS (
    SELECT *, (
        SELECT o FROM occupancy o
        WHERE o.site_id = p.site_id AND occupancy_date < prediction_date AND created_at <= prediction_timestamp
        ORDER BY occupancy_date DESC, created_at DESC, fill_rate DESC
        LIMIT 1
    ) AS known_report, (
        SELECT o FROM occupancy o
        WHERE o.site_id = p.site_id AND occupancy_date < prediction_date
        ORDER BY occupancy_date DESC, created_at DESC NULLS LAST, fill_rate DESC
        LIMIT 1
    ) AS final_report
    FROM predictions p
)
SELECT site_id, prediction_date, model_version, prediction_timestamp,
    known_report.occupancy_date AS known_date, known_report.fill_rate AS known_fill_rate,
    final_report.occupancy_date AS final_date, final_report.fill_rate AS final_fill_rate,
    known_date IS DISTINCT FROM final_date OR known_fill_rate IS DISTINCT FROM final_fill_rate AS is_skewed
FROM compared
