"""Queries for data loading, end-of-day close and export."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sitecast.errors import NoDataError
from sitecast.jobs import closing, cycle, loading, reporting
from sitecast.monitoring import ingest
from sitecast.monitoring.outcomes import SITE_DAY
from sitecast.session import scratch_folder
from sitecast.sources.schemas import (
    ATTEMPTS,
    INGEST_LOG,
    OCCUPANCY,
    PARCELS,
    PREDICTIONS,
)
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import ScratchWarehouse

log = logging.getLogger(__name__)

_DAY_CLOSE_TABLES = (OCCUPANCY, PREDICTIONS, INGEST_LOG)
_DAILY_LOAD_TABLES = (PARCELS, ATTEMPTS, *_DAY_CLOSE_TABLES)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and compare source and target row counts."""
    warehouse = ScratchWarehouse(spark, data_dir)
    return loading.full_load(warehouse.source, warehouse)


def morning_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged batches not yet in the ingest log and report what was loaded, rejected or skipped."""
    warehouse = ScratchWarehouse(spark, data_dir, (PARCELS, ATTEMPTS, INGEST_LOG))
    return loading.morning_load(warehouse.source, warehouse)


def close_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the latest day with a morning load and return its predictions with actuals and new delivery counts."""
    warehouse = ScratchWarehouse(spark, data_dir, _DAY_CLOSE_TABLES)
    try:
        closed_dates = [closing.close_day(warehouse)]
    except NoDataError as exc:
        log.error("%s", exc)
        closed_dates = []
    occupancy_df = warehouse.read_days(OCCUPANCY, closed_dates).withColumnRenamed(
        "occupancy_date", "prediction_date"
    )
    return (
        warehouse.read_days(PREDICTIONS, closed_dates)
        .join(occupancy_df, list(SITE_DAY), "left")
        .select(
            *PREDICTIONS.key,
            "predicted_fill_rate",
            "daily_deliveries",
            "actual_fill_rate",
            "prediction_error"
        )
    )


def close_open_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every day with a morning load but no evening load, and report what each close replaced and wrote."""
    return closing.close_open_days(ScratchWarehouse(spark, data_dir, _DAY_CLOSE_TABLES))


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, score, close and evaluate each newly staged day in order."""
    warehouse = ScratchWarehouse(spark, data_dir, _DAILY_LOAD_TABLES)
    return cycle.run_days(warehouse.source, warehouse)


def rollback_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back all daily loads and report each table's row count before and after."""
    return loading.rollback_batches(
        ScratchWarehouse(spark, data_dir, _DAILY_LOAD_TABLES), confirm=True
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the core tables as CSV, then read them back and profile every column."""
    return reporting.export_csv(TableReader(spark, data_dir), scratch_folder(spark))


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load progress, the next date to load and the number of days pending scoring."""
    tables = TableReader(spark, data_dir)
    return ingest.loading_status(tables.ingest_log, tables.parcels, tables.predictions)


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with a morning load but no predictions, in scoring order."""
    tables = TableReader(spark, data_dir)
    return ingest.scoring_queue(tables.ingest_log, tables.predictions)


def reconcile_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's logged row count with the current row count for its date."""
    tables = TableReader(spark, data_dir)
    return ingest.reconcile_log(
        tables.ingest_log, tables.parcels, tables.attempts, tables.occupancy
    )
