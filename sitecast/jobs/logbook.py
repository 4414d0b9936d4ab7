"""Helpers for writing to the ingest log."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from sitecast.functions.dates import is_in_dates
from sitecast.session import small_frame
from sitecast.sources.schemas import INGEST_LOG
from sitecast.sources.warehouse import Warehouse


def log_success(
    warehouse: Warehouse,
    phase: str,
    records_added: Mapping[date, int],
    now: datetime,
    notes: str | None = None,
) -> None:
    """Append a SUCCESS entry for each batch date not already logged for this phase."""
    log_table = warehouse.table(INGEST_LOG)
    is_match = (col("phase") == phase) & is_in_dates("batch_date", records_added)
    max_id, logged = (
        log_table.read()
        .agg(F.max("log_id"), collect_set(when(is_match, col("batch_date"))))
        .first()
    )
    rows = [
        (log_id, day, now, phase, records_added[day], "SUCCESS", notes)
        for log_id, day in enumerate(
            sorted(records_added.keys() - logged), start=(max_id or 0) + 1
        )
    ]
    if rows:
        log_table.append(
            small_frame(warehouse.spark, rows, INGEST_LOG.schema).coalesce(1)
        )
