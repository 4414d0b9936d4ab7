"""Full and daily incremental warehouse loads, and rollback of daily loads."""

import logging
from collections import Counter
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sitecast.errors import UnsafeWriteError
from sitecast.functions.dates import timestamp_literal, utc_now
from sitecast.jobs.logbook import log_success
from sitecast.monitoring.ingest import logged_days
from sitecast.network.occupancy import count_occupancy
from sitecast.operators.periods import distinct_days
from sitecast.quality.columns import date_span
from sitecast.quality.staging import FEEDS, Feed
from sitecast.session import checkpoint, run_in_parallel, small_frame
from sitecast.sources.schemas import (
    ATTEMPTS,
    CORE_TABLES,
    INGEST_LOG,
    LOAD_BATCH,
    MORNING,
    OCCUPANCY,
    PARCELS,
    PREDICTIONS,
    SITES,
    TableSpec,
)
from sitecast.sources.stored import StoredTable
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FULL_LOAD_REPORT_SCHEMA = "table_name string, expected_rows bigint, loaded_rows bigint, first_date date, last_date date, counts_match boolean"
_MORNING_REPORT_SCHEMA = (
    "batch_date date, outcome string, parcels_loaded bigint, attempts_loaded bigint, rows_rejected bigint, "
    "records_added bigint"
)
_ROLLBACK_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, last_date_after date"
)


def full_load(
    source: TableReader, warehouse: Warehouse, now: datetime | None = None
) -> DataFrame:
    """Overwrite the core tables with the source sites, parcels and attempts, and the derived occupancy.

    If the job is interrupted, each table contains either its old rows or its new ones.

    Returns:
        One row per table, reconciling the written row count with the count read back.
    """
    loaded_at = timestamp_literal(now or utc_now())

    def load_table(spec: TableSpec) -> tuple:
        df = (
            count_occupancy(source.attempts, source.sites)
            if spec is OCCUPANCY
            else source.read(spec)
        )
        observation = Observation()
        table = warehouse.table(spec)
        table.replace(df.withColumn("created_at", loaded_at), observation)
        expected_count = observation.get["rows"]
        loaded_count, first_date, last_date = (
            table.read().agg(F.count("*"), *date_span(spec)).first()
        )
        if loaded_count != expected_count:
            log.error(
                "Sent %d rows to %s but read back %d",
                expected_count,
                spec.name,
                loaded_count,
            )
        return (
            spec.name,
            expected_count,
            loaded_count,
            first_date,
            last_date,
            loaded_count == expected_count,
        )

    warehouse.check_apart_from(source, CORE_TABLES)
    # Fail on a missing table or column before anything is overwritten.
    run_in_parallel(
        source.spark,
        lambda spec: source.check_schema(spec, ["created_at"]),
        (SITES, PARCELS, ATTEMPTS),
    )
    report = run_in_parallel(warehouse.spark, load_table, CORE_TABLES)
    warehouse.start_new_history()
    return small_frame(warehouse.spark, report, _FULL_LOAD_REPORT_SCHEMA)


def list_staged_days(staging: TableReader) -> list[date]:
    """Return the staged batch dates in ascending order.

    Raises:
        SchemaError: A staging table has a missing column or a type mismatch. Without this check, a missing column
            would be read as all nulls under the declared schema, and the batch would still be logged as loaded.
    """
    run_in_parallel(
        staging.spark, lambda feed: staging.check_schema(feed.staged), FEEDS
    )
    parcels_df, attempts_df = (
        staging.read(feed.staged).select("batch_date") for feed in FEEDS
    )
    return distinct_days(parcels_df.union(attempts_df), "batch_date")


def morning_load(
    staging: TableReader,
    warehouse: Warehouse,
    batch_date: date | None = None,
    now: datetime | None = None,
    notes: str | None = None,
) -> DataFrame:
    """Append valid rows from all staged batches, or only ``batch_date``, skipping batches already logged as loaded.

    Rows keep their event dates, so a batch spans several date partitions. Each batch has its own subdirectory in
    each partition, which a retry overwrites, so retries are idempotent. Rejected rows are quarantined as raw text.

    Returns:
        One row per batch with its status (LOADED or SKIPPED) and row counts.

    Raises:
        SchemaError: A staging table does not match its declared schema. Nothing is written or logged.
    """
    now = now or utc_now()
    batch_dates = [
        day for day in list_staged_days(staging) if batch_date in (None, day)
    ]
    new_dates = sorted(
        set(batch_dates)
        - set(distinct_days(logged_days(warehouse.ingest_log, MORNING), "batch_date"))
    )

    def load_feed(feed: Feed) -> tuple[Counter[date], Counter[date]]:
        """Write a feed's new batches and read back the loaded and rejected row counts per batch."""
        staged_df = staging.read_days(feed.staged, new_dates)
        audit_columns = {
            "created_at": timestamp_literal(now),
            LOAD_BATCH: col("batch_date"),
        }
        target_table = warehouse.table(feed.target)
        rejects_table = warehouse.table(feed.rejects)
        valid_df = checkpoint(feed.valid_rows(staged_df).withColumns(audit_columns))
        target_table.put(valid_df)
        rejects_table.put(feed.rejected_rows(staged_df))
        loaded_counts = target_table.rows_per_batch(
            new_dates, distinct_days(valid_df, feed.target.date_column)
        )
        return loaded_counts, rejects_table.total_per_day(new_dates, F.count("*"))

    report = {day: (day, "SKIPPED", 0, 0, 0, 0) for day in batch_dates}
    if new_dates:
        (parcels, rejected_parcels), (attempts, rejected_attempts) = run_in_parallel(
            warehouse.spark, load_feed, FEEDS
        )
        added = parcels + attempts
        rejected = rejected_parcels + rejected_attempts
        log_success(
            warehouse, MORNING, {day: added[day] for day in new_dates}, now, notes
        )
        report |= {
            day: (day, "LOADED", parcels[day], attempts[day], rejected[day], added[day])
            for day in new_dates
        }
    return small_frame(warehouse.spark, report.values(), _MORNING_REPORT_SCHEMA)


def rollback_batches(warehouse: Warehouse, *, confirm: bool = False) -> DataFrame:
    """Roll back all daily loads: clear logged dates from the fact tables, then truncate predictions and the log.

    Existing snapshots may contain the deleted rows, so they are no longer reused unless pinned. The ingest log is
    truncated last because it tracks what remains to be rolled back. If the log is empty, this is a no-op.

    Returns:
        One row per table with its row counts before and after, and its latest remaining date.
    """
    if not confirm:
        raise UnsafeWriteError(
            "A rollback removes every daily load and all predictions, and must be confirmed"
        )
    spark = warehouse.spark
    fact_tables = [warehouse.table(spec) for spec in (PARCELS, ATTEMPTS, OCCUPANCY)]
    predictions = warehouse.table(PREDICTIONS)
    ingest_log = warehouse.table(INGEST_LOG)
    tables = [*fact_tables, predictions, ingest_log]
    before = run_in_parallel(spark, _get_row_count_and_max_date, tables)
    if days := distinct_days(ingest_log.read(), "batch_date"):
        run_in_parallel(spark, lambda table: table.clear_days(days), fact_tables)
        warehouse.start_new_history()
        predictions.truncate()
        ingest_log.truncate()
    after = run_in_parallel(spark, _get_row_count_and_max_date, tables)
    report = [
        (table.spec.name, count, *stats)
        for table, (count, _), stats in zip(tables, before, after, strict=True)
    ]
    return small_frame(spark, report, _ROLLBACK_REPORT_SCHEMA)


def _get_row_count_and_max_date(table: StoredTable) -> tuple[int, date | None]:
    return table.read().agg(F.count("*"), F.max(table.spec.date_column)).first()
