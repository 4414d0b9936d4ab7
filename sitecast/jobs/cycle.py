"""The end-to-end daily cycle: morning load, scoring, evening close and evaluation."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from sitecast.errors import NoDataError
from sitecast.functions.dates import is_in_dates, timestamp_literal
from sitecast.jobs.closing import close_day
from sitecast.jobs.loading import morning_load, list_staged_days
from sitecast.jobs.scoring import store_forecasts
from sitecast.models.last_value import LAST_VALUE, forecast_last_value
from sitecast.monitoring.accuracy import alert_counts, error_metrics
from sitecast.monitoring.ingest import logged_days
from sitecast.monitoring.outcomes import with_outcome
from sitecast.operators.aggregates import with_totals
from sitecast.operators.periods import distinct_days
from sitecast.settings import ALERT_THRESHOLD
from sitecast.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    MORNING,
    OCCUPANCY,
    PREDICTIONS,
    TIMESTAMP,
    columns,
    daily_table,
)
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CYCLE_DAYS = daily_table(
    "cycle_days",
    columns(
        batch_date=DATE,
        logged_at=TIMESTAMP,
        records_added=BIGINT,
        predictions_made=BIGINT,
        occupancy_rows=BIGINT,
        predictions_evaluated=BIGINT,
        mae=DOUBLE,
        total_alerts=BIGINT,
        correct_alerts=BIGINT,
    ),
    key=("batch_date", "logged_at"),
    date_column="batch_date",
)
"""One row per completed day, written last. ``logged_at`` links it to the morning load's row in the ingest log."""

_STARTED_BY_CYCLE = "daily cycle"


def run_days(
    staging: TableReader,
    warehouse: Warehouse,
    *,
    threshold: float = ALERT_THRESHOLD,
    now: datetime | None = None
) -> DataFrame:
    """Process all staged days not yet loaded, in date order, so that each sees the previous day's output.

    Days left incomplete by an earlier run are resumed. Forecasts use the last known fill rates.

    Returns:
        One row per processed day with load, scoring and close counts, and forecast accuracy metrics.
    """
    loaded_days = distinct_days(
        logged_days(warehouse.ingest_log, MORNING), "batch_date"
    )
    completed = warehouse.table(CYCLE_DAYS).read()
    incomplete = _get_cycle_morning_loads(warehouse).join(
        completed, list(CYCLE_DAYS.key), "left_anti"
    )
    days = sorted(
        (set(list_staged_days(staging)) - set(loaded_days))
        | set(distinct_days(incomplete, "batch_date"))
    )
    for day in days:
        morning_load(staging, warehouse, day, now, notes=_STARTED_BY_CYCLE)
        _finish_day(warehouse, day, threshold, now)
    return warehouse.table(CYCLE_DAYS).read_days(days).drop("logged_at")


def _get_cycle_morning_loads(warehouse: Warehouse) -> DataFrame:
    is_from_cycle = (col("phase") == MORNING) & (col("notes") == _STARTED_BY_CYCLE)
    return warehouse.ingest_log.filter(is_from_cycle).select(
        "batch_date", "logged_at", "records_added"
    )


def _finish_day(
    warehouse: Warehouse, day: date, threshold: float, now: datetime | None
) -> None:
    """Score, close and evaluate a day after its morning load. Every step is idempotent."""
    load_log = _get_cycle_morning_loads(warehouse).filter(
        is_in_dates("batch_date", [day])
    )
    # Forecasts use the morning load's timestamp so that a resumed run can identify its own predictions.
    started_at = load_log.first().logged_at
    if warehouse.read_days(PREDICTIONS, [day]).isEmpty():
        forecasts = forecast_last_value(warehouse.occupancy, warehouse.sites, [day])
        store_forecasts(warehouse, forecasts, [day], lit(LAST_VALUE), started_at)

    try:
        closed_days = [close_day(warehouse, day, now)]
    except NoDataError as exc:
        log.warning("%s", exc)
        closed_days = []

    predictions = warehouse.read_days(PREDICTIONS, [day])
    is_from_cycle = (col("model_version") == LAST_VALUE) & (
        col("prediction_timestamp") == timestamp_literal(started_at)
    )
    counts = {
        "predictions_made": predictions.agg(count_if(is_from_cycle)).scalar(),
        "occupancy_rows": warehouse.read_days(OCCUPANCY, [day])
        .agg(count("*"))
        .scalar(),
    }
    evaluated = with_outcome(predictions, warehouse.read_days(OCCUPANCY, closed_days))
    evaluation = evaluated.agg(*error_metrics(), *alert_counts(threshold))
    warehouse.table(CYCLE_DAYS).put(
        with_totals(load_log.withColumns(counts), evaluation)
    )
