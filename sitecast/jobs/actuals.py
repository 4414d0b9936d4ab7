"""Jobs that update stored predictions with actuals.

Parquet does not support row-level updates, so each job finds the affected days and rewrites only those,
including all of their rows and model versions.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from sitecast.errors import NoDataError
from sitecast.functions.dates import is_in_dates
from sitecast.functions.metrics import mean_absolute_error
from sitecast.monitoring.accuracy import DAY_AND_VERSION, daily_evaluation
from sitecast.monitoring.alerts import is_high_risk
from sitecast.monitoring.ingest import logged_days
from sitecast.monitoring.outcomes import (
    SITE_DAY,
    fill_closed_day_outcomes,
    find_evaluable_site_days,
    latest_evaluable_day,
    with_outcome,
)
from sitecast.operators.periods import distinct_days, last_day
from sitecast.session import checkpoint
from sitecast.settings import ALERT_THRESHOLD
from sitecast.sources.schemas import EVENING, OCCUPANCY, PREDICTIONS
from sitecast.sources.warehouse import Warehouse


def join_actuals(
    predictions: DataFrame,
    occupancy: DataFrame,
    *,
    overwrite: bool,
    closed_days: Collection[date] = (),
) -> DataFrame:
    """Set the actual and error on predictions with an outcome. Existing actuals are kept unless ``overwrite`` is set.

    Adds ``old_actual_fill_rate`` and an ``is_changed`` flag for rows whose actual or error changed.
    """
    outcome = col("fill_rate")
    actual = col("actual_fill_rate")
    error = col("prediction_error")
    should_update = (
        outcome.isNotNull() if overwrite else outcome.isNotNull() & actual.isNull()
    )
    return with_outcome(predictions, occupancy, "left", closed_days).withColumns(
        {
            "old_actual_fill_rate": actual,
            "is_changed": should_update
            & ~(actual.eqNullSafe(outcome) & error.eqNullSafe(col("error"))),
            "actual_fill_rate": when(should_update, outcome).otherwise(actual),
            "prediction_error": when(should_update, col("error")).otherwise(error),
        }
    )


def store_actuals(
    warehouse: Warehouse,
    occupancy: DataFrame,
    days: list[date],
    *,
    overwrite: bool,
    closed_days: Collection[date] = (),
) -> None:
    """Rewrite the predictions for ``days`` with actuals from ``occupancy``, defaulting to 0 on ``closed_days``."""
    if days:
        table = warehouse.table(PREDICTIONS)
        reports = occupancy.filter(is_in_dates("occupancy_date", days))
        table.rewrite(
            join_actuals(
                table.read_days(days),
                reports,
                overwrite=overwrite,
                closed_days=closed_days,
            )
        )


def backfill_actuals(
    warehouse: Warehouse, *, closed_as_empty: bool = False
) -> DataFrame:
    """Backfill late-arriving actuals across all days. Existing actuals are never overwritten.

    With ``closed_as_empty``, a site with no report on a day with a logged evening close gets an actual of 0.

    Returns:
        One row per day with the number of predictions and how many of them now have an actual.
    """
    occupancy = warehouse.occupancy
    closed_days = _get_closed_days(warehouse) if closed_as_empty else []
    pending = warehouse.predictions.filter(col("actual_fill_rate").isNull()).select(
        *SITE_DAY
    )
    fillable = find_evaluable_site_days(pending, occupancy).unionByName(
        pending.filter(is_in_dates("prediction_date", closed_days))
    )
    days = distinct_days(fillable, "prediction_date")
    store_actuals(warehouse, occupancy, days, overwrite=False, closed_days=closed_days)
    return warehouse.predictions.groupBy("prediction_date").agg(
        count("*").alias("predictions"),
        count("actual_fill_rate").alias("predictions_with_actual"),
    )


def settle_closed_days(
    warehouse: Warehouse, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Backfill actuals, defaulting to 0 on closed days so that alerts for sites with no parcels are resolved.

    Returns:
        One row per day and model version with counts of missing actuals by fill source, counts of previously open
        alerts by resolution, and the mean absolute error of all predictions that now have an actual.
    """
    occupancy = warehouse.occupancy
    closed_days = _get_closed_days(warehouse)
    joined = with_outcome(warehouse.predictions, occupancy, "left").withColumn(
        "has_report", isnotnull("fill_rate")
    )
    known_sites = warehouse.sites.select("site_id", lit(True).alias("is_known"))
    outcome = col("fill_rate")
    was_missing = col("actual_fill_rate").isNull()
    was_open_alert = was_missing & is_high_risk(threshold) & col("is_known")
    report = checkpoint(
        fill_closed_day_outcomes(joined, closed_days)
        .join(known_sites, "site_id", "left")
        .groupBy(*DAY_AND_VERSION)
        .agg(
            count_if(was_missing & col("has_report")).alias("filled_from_report"),
            count_if(was_missing & ~col("has_report") & outcome.isNotNull()).alias(
                "filled_as_empty"
            ),
            count_if(was_missing & outcome.isNull()).alias("still_missing"),
            count_if(was_open_alert & (outcome > threshold)).alias("alerts_confirmed"),
            count_if(was_open_alert & (outcome <= threshold)).alias("alerts_dismissed"),
            count_if(was_open_alert & outcome.isNull()).alias("alerts_still_open"),
            mean_absolute_error(
                col("predicted_fill_rate") - coalesce("actual_fill_rate", outcome)
            ).alias("mae"),
        )
    )
    days = distinct_days(
        report.filter(col("filled_from_report") + col("filled_as_empty") > 0),
        "prediction_date",
    )
    store_actuals(warehouse, occupancy, days, overwrite=False, closed_days=closed_days)
    return report


def overwrite_actuals(warehouse: Warehouse) -> DataFrame:
    """Recompute the actual and error for every prediction with an outcome. Run this after data corrections.

    Returns:
        The predictions whose actual changed, including the previous value.
    """
    occupancy = warehouse.occupancy
    changed = checkpoint(
        join_actuals(warehouse.predictions, occupancy, overwrite=True).filter(
            "is_changed"
        )
    )
    store_actuals(
        warehouse, occupancy, distinct_days(changed, "prediction_date"), overwrite=True
    )
    return changed.filter(
        ~col("actual_fill_rate").eqNullSafe(col("old_actual_fill_rate"))
    ).select(
        *PREDICTIONS.key,
        "predicted_fill_rate",
        "old_actual_fill_rate",
        "actual_fill_rate",
        "prediction_error",
    )


def evaluate_day(
    warehouse: Warehouse,
    day: date | None = None,
    threshold: float = ALERT_THRESHOLD,
    *,
    closed_as_empty: bool = False,
) -> DataFrame:
    """Evaluate one day's predictions and store their actuals. Defaults to the latest day with any outcome.

    With ``closed_as_empty``, a site with no report on a day with a logged evening close has an outcome of 0.

    Returns:
        One row with the day's error metrics, alert precision and rating, which is also saved to ``evaluations``.

    Raises:
        NoDataError: No prediction for that day has an outcome.
    """
    closed_days = _get_closed_days(warehouse) if closed_as_empty else []
    day = day or _latest_day_with_outcomes(warehouse, closed_days)
    if day is None:
        raise NoDataError("No prediction has an outcome yet")
    occupancy = warehouse.read_days(OCCUPANCY, [day])
    evaluated = with_outcome(
        warehouse.read_days(PREDICTIONS, [day]), occupancy, closed_days=closed_days
    )
    evaluation = checkpoint(daily_evaluation(evaluated, threshold))
    if evaluation.isEmpty():
        raise NoDataError(f"No prediction for {day} has an outcome")
    store_actuals(warehouse, occupancy, [day], overwrite=True, closed_days=closed_days)
    warehouse.save_daily_report("evaluations", evaluation, "prediction_date")
    return evaluation


def _get_closed_days(warehouse: Warehouse) -> list[date]:
    return distinct_days(logged_days(warehouse.ingest_log, EVENING), "batch_date")


def _latest_day_with_outcomes(
    warehouse: Warehouse, closed_days: list[date]
) -> date | None:
    last_reported = latest_evaluable_day(warehouse.predictions, warehouse.occupancy)
    last_closed = (
        last_day(warehouse.read_days(PREDICTIONS, closed_days), "prediction_date")
        if closed_days
        else None
    )
    return max(filter(None, (last_reported, last_closed)), default=None)
