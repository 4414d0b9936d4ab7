"""Alerts for sites forecast to be near capacity and for high forecast error, plus alert quality metrics."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    row_number,
    spark_partition_id,
)

from sitecast.functions import metrics
from sitecast.functions.dates import is_in_dates
from sitecast.monitoring.ingest import logged_days
from sitecast.monitoring.outcomes import latest_evaluable_day, with_outcome
from sitecast.operators.aggregates import with_totals
from sitecast.operators.periods import distinct_days, last_day_subquery
from sitecast.settings import ALERT_THRESHOLD
from sitecast.sources.schemas import EVENING


def is_high_risk(threshold: float = ALERT_THRESHOLD) -> Column:
    return col("predicted_fill_rate") > threshold


def open_alerts(
    predictions: DataFrame, sites: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return high-risk forecasts from any day that have no actual yet, highest predicted fill rate first."""
    pending = predictions.filter(
        is_high_risk(threshold) & col("actual_fill_rate").isNull()
    )
    return (
        _with_site(pending, sites)
        .select(
            "prediction_id",
            "site_id",
            "site_name",
            "site_type",
            "prediction_date",
            "predicted_fill_rate",
            "capacity",
            "predicted_occupancy",
            "model_version",
            "prediction_timestamp",
        )
        .transform(_sort_by_urgency)
    )


def get_current_alerts(
    predictions: DataFrame, sites: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return high-risk forecasts, evaluated or not, for the latest day that has any, highest first."""
    high_risk = predictions.filter(is_high_risk(threshold))
    latest = high_risk.filter(
        col("prediction_date") == last_day_subquery(high_risk, "prediction_date")
    )
    return (
        _with_site(latest, sites)
        .select(
            "site_id",
            "site_name",
            "site_type",
            "prediction_date",
            "model_version",
            "predicted_fill_rate",
            "capacity",
            "predicted_occupancy",
        )
        .transform(_sort_by_urgency)
    )


def get_top_alerts(
    predictions: DataFrame,
    sites: DataFrame,
    limit: int = 20,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return the top ``limit`` current alerts by urgency, each with its rank and the total alert count."""
    alerts = get_current_alerts(predictions, sites, threshold).drop("site_type")
    # The window ranks at most ``limit`` rows, and each upstream task keeps only its own top ``limit``.
    rank = row_number().over(
        Window.partitionBy("prediction_date").orderBy(*_urgency_order())
    )
    ranked = alerts.limit(limit).select(rank.alias("alert_rank"), "*")
    return with_totals(ranked, alerts.agg(count("*").alias("total_alerts")))


def error_alerts(
    predictions: DataFrame,
    occupancy: DataFrame,
    sites: DataFrame,
    max_mae: float = metrics.GOOD_MAE,
) -> DataFrame:
    """Return the site and model version pairs whose MAE is at least ``max_mae`` in the latest evaluated week."""
    week_ending = lit(latest_evaluable_day(predictions, occupancy)).cast("date")
    recent = predictions.filter(col("prediction_date") > date_sub(week_ending, 7))
    errors = (
        with_outcome(recent, occupancy)
        .groupBy("site_id", "model_version")
        .agg(
            count("*").alias("predictions_evaluated"),
            metrics.mean_absolute_error(col("error")).alias("mae"),
            count_if(col("error") > 0).alias("over_predictions"),
        )
    )
    return (
        errors.filter(metrics.round_for_comparison(col("mae")) >= max_mae)
        .join(sites, "site_id")
        .select(
            week_ending.alias("week_ending"),
            "site_id",
            "model_version",
            "site_name",
            "site_type",
            "predictions_evaluated",
            "mae",
            "over_predictions",
        )
    )


def evaluate_thresholds(
    predictions: DataFrame,
    occupancy: DataFrame,
    ingest_log: DataFrame,
    thresholds: Iterable[float],
) -> DataFrame:
    """Backtest alert precision and recall per model version and threshold over closed days.

    Once a day is closed, a site without a report had no deliveries, so an alert for it is a false positive.
    """
    closed_days = distinct_days(logged_days(ingest_log, EVENING), "batch_date")
    evaluated = with_outcome(
        predictions.filter(is_in_dates("prediction_date", closed_days)),
        occupancy,
        "left",
        closed_days,
    )
    by_threshold = evaluated.withColumn(
        "threshold", explode(lit(sorted(set(thresholds))))
    )
    is_alert = col("predicted_fill_rate") > col("threshold")
    is_actual_positive = col("fill_rate") > col("threshold")
    true_positives = count_if(is_alert & is_actual_positive)
    threshold_pct = F.round(100 * col("threshold")).cast("int").alias("threshold_pct")
    return by_threshold.groupBy("model_version", threshold_pct).agg(
        count("*").alias("predictions_evaluated"),
        count_if(is_alert).alias("total_alerts"),
        true_positives.alias("correct_alerts"),
        count_if(is_actual_positive & ~is_alert).alias("missed_alerts"),
        metrics.percent(true_positives, count_if(is_alert)).alias("precision_pct"),
        metrics.percent(true_positives, count_if(is_actual_positive)).alias(
            "recall_pct"
        ),
    )


def _with_site(predictions: DataFrame, sites: DataFrame) -> DataFrame:
    predicted_occupancy = F.round(
        col("predicted_fill_rate") * col("capacity")
    ).try_cast("bigint")
    return predictions.join(sites, "site_id").withColumn(
        "predicted_occupancy", predicted_occupancy
    )


def _sort_by_urgency(alerts: DataFrame) -> DataFrame:
    # Equal sort keys go to the same task, so break ties by source partition ID to avoid skew from duplicate alerts.
    return alerts.orderBy(*_urgency_order(), spark_partition_id())


def _urgency_order() -> list[Column]:
    return [desc("predicted_fill_rate"), asc("site_id"), asc("model_version")]
