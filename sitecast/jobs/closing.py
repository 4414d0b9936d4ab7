"""Evening close: aggregate a day's delivery attempts into occupancy and update its predictions with actuals."""

from collections import Counter
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from sitecast.errors import NoDataError
from sitecast.functions.dates import timestamp_literal, utc_now
from sitecast.jobs.actuals import store_actuals
from sitecast.jobs.logbook import log_success
from sitecast.monitoring.ingest import logged_days, find_open_days
from sitecast.network.occupancy import count_occupancy
from sitecast.operators.periods import distinct_days, last_day
from sitecast.session import small_frame
from sitecast.sources.schemas import ATTEMPTS, EVENING, MORNING, OCCUPANCY, PREDICTIONS
from sitecast.sources.warehouse import Warehouse

_CLOSE_REPORT_SCHEMA = "batch_date date, replaced_rows bigint, occupancy_rows bigint, deliveries bigint, predictions_with_actual bigint"


def close_day(
    warehouse: Warehouse, day: date | None = None, now: datetime | None = None
) -> date:
    """Idempotently close one day and return its date. Defaults to the latest day with a logged morning load.

    Raises:
        NoDataError: No morning load is logged, or the day has no delivery attempts. Nothing is written.
    """
    day = day or last_day(logged_days(warehouse.ingest_log, MORNING), "batch_date")
    if day is None:
        raise NoDataError("No morning is logged, so there is no day to close")
    if warehouse.read_days(ATTEMPTS, [day]).isEmpty():
        raise NoDataError(f"{day} has no delivery attempts and cannot be closed")
    _run_daily_close(warehouse, [day], now or utc_now())
    return day


def close_open_days(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Close all days that have a morning load and delivery attempts but no evening close, in a single batch.

    Returns:
        One row per closed day with counts of occupancy rows replaced and written, deliveries, and predictions
        that now have an actual.
    """
    open_days = distinct_days(find_open_days(warehouse.ingest_log), "batch_date")
    days = distinct_days(warehouse.read_days(ATTEMPTS, open_days), "attempt_date")
    if not days:
        return small_frame(warehouse.spark, [], _CLOSE_REPORT_SCHEMA)
    occupancy = warehouse.table(OCCUPANCY)
    rows_replaced = occupancy.total_per_day(days, count("*"))
    rows_written = _run_daily_close(warehouse, days, now or utc_now())
    deliveries = occupancy.total_per_day(days, F.sum("daily_deliveries"))
    actual_counts = warehouse.table(PREDICTIONS).total_per_day(
        days, count("actual_fill_rate")
    )
    report = [
        (
            day,
            rows_replaced[day],
            rows_written[day],
            deliveries[day],
            actual_counts[day],
        )
        for day in days
    ]
    return small_frame(warehouse.spark, report, _CLOSE_REPORT_SCHEMA)


def _run_daily_close(
    warehouse: Warehouse, days: list[date], now: datetime
) -> Counter[date]:
    """Overwrite occupancy for ``days``, fill missing actuals, log each close, and return row counts per day."""
    table = warehouse.table(OCCUPANCY)
    occupancy = count_occupancy(warehouse.read_days(ATTEMPTS, days), warehouse.sites)
    # Preserve the load time of unchanged rows so that a rerun does not look like new data.
    load_times = (
        table.read_days(days)
        .groupBy(*occupancy.columns)
        .agg(F.max("created_at").alias("created_at"))
    )
    joined = occupancy.join(load_times, occupancy.columns, "left")
    table.rewrite(
        joined.withColumn("created_at", coalesce("created_at", timestamp_literal(now))),
        days,
    )
    store_actuals(warehouse, table.read_days(days), days, overwrite=False)
    rows_written = table.total_per_day(days, count("*"))
    log_success(warehouse, EVENING, {day: rows_written[day] for day in days}, now)
    return rows_written
