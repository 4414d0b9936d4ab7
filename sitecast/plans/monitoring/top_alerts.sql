SELECT (row_number() OVER (ORDER BY predicted_fill_rate DESC, site_id, model_version))::INT AS alert_rank,
    * EXCLUDE (site_type), count(*) OVER () AS total_alerts
FROM $current_alerts
QUALIFY alert_rank <= 20
