"""Each parcel's latest delivery status, from attempts that arrive late and out of order.

The table has one row for every parcel ever seen, partitioned by first attempt date. Most rows in a batch belong to the
last few days. Partitions are bucketed, so a late event or a reused tracking number rewrites only one bucket of its
partition. Per-partition Bloom filters on the tracking number determine which partitions to scan for a batch's parcels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from sitecast.sources.schemas import (
    ATTEMPTS,
    BIGINT,
    DATE,
    STRING,
    columns,
    daily_table,
)
from sitecast.sources.warehouse import Warehouse
from sitecast.streaming.batches import Stream, merge_batch
from sitecast.streaming.key_filters import KeyBloomFilters

PARCEL_STATUS = daily_table(
    "parcel_status",
    columns(
        tracking_number=STRING,
        attempt_date=DATE,
        attempt_number=BIGINT,
        delivery_status=STRING,
        site_id=BIGINT,
        rows_seen=BIGINT,
        first_attempt_date=DATE,
    ),
    key=("tracking_number",),
    date_column="first_attempt_date",
    buckets=8,
)


def update_parcel_status(
    warehouse: Warehouse, attempts: DataFrame, batch_id: int
) -> None:
    """Upsert the batch by tracking number."""
    statuses = attempts.withColumns(
        {"rows_seen": lit(1), "first_attempt_date": col("attempt_date")}
    )
    merge_batch(
        warehouse.table(PARCEL_STATUS),
        statuses,
        _get_latest_statuses,
        batch_id,
        KeyBloomFilters(warehouse, PARCEL_STATUS),
    )


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    """Return each parcel's latest status, row count and first attempt date, regardless of arrival order."""
    per_parcel = statuses.groupBy("tracking_number").agg(
        F.max(
            struct("attempt_date", "attempt_number", "delivery_status", "site_id")
        ).alias("latest"),
        F.sum("rows_seen").alias("rows_seen"),
        F.min("first_attempt_date").alias("first_attempt_date"),
    )
    return per_parcel.select(
        "tracking_number", "latest.*", "rows_seen", "first_attempt_date"
    )


STATUS_STREAM = Stream(ATTEMPTS, PARCEL_STATUS, update_parcel_status)
