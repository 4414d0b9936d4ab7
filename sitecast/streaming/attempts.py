"""Tables updated incrementally from the delivery attempts stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when, xxhash64
from pyspark.sql.types import StructType

from sitecast.network.occupancy import site_deliveries, with_capacity, with_fill_rate
from sitecast.operators.joins import can_broadcast
from sitecast.operators.periods import distinct_days
from sitecast.settings import ALERT_THRESHOLD
from sitecast.sources.schemas import (
    ATTEMPTS,
    BIGINT,
    DATE,
    DOUBLE,
    OCCUPANCY,
    STRING,
    columns,
    daily_table,
)
from sitecast.sources.warehouse import Warehouse
from sitecast.streaming.batches import Stream, merge_batch

ATTEMPT_EVENTS = daily_table(
    "attempt_events",
    StructType([field for field in ATTEMPTS.schema if field.name != "created_at"]),
    key=tuple(name for name in ATTEMPTS.columns if name != "created_at"),
    date_column="attempt_date",
)
LIVE_OCCUPANCY = daily_table(
    "live_occupancy",
    columns(
        site_id=BIGINT,
        occupancy_date=DATE,
        daily_deliveries=BIGINT,
        fill_rate=DOUBLE,
        last_delivery_time=STRING,
    ),
    key=OCCUPANCY.key,
    date_column="occupancy_date",
)
DELIVERIES_BY_MINUTE = daily_table(
    "deliveries_by_minute",
    columns(
        site_id=BIGINT, occupancy_date=DATE, attempt_time=STRING, deliveries=BIGINT
    ),
    key=(*OCCUPANCY.key, "attempt_time"),
    date_column="occupancy_date",
)
CAPACITY_ALERTS = daily_table(
    "capacity_alerts",
    columns(
        site_id=BIGINT,
        alert_date=DATE,
        alert_time=STRING,
        full_time=STRING,
        daily_deliveries=BIGINT,
        capacity=BIGINT,
    ),
    key=("site_id", "alert_date"),
    date_column="alert_date",
)


def land_new_events(warehouse: Warehouse, attempts: DataFrame, _batch_id: int) -> None:
    """Append new events, deduplicating on every column except the load time, which differs for re-sent rows.

    The key includes the event date, so only the batch's date partitions are scanned. Replaying a batch adds no rows.
    """
    table = warehouse.table(ATTEMPT_EVENTS)
    events = attempts.select(*ATTEMPT_EVENTS.key).distinct()
    existing = table.read_days(distinct_days(attempts, "attempt_date"))
    id_hashes = attempts.select(xxhash64("attempt_id").alias("id_hash"))
    if can_broadcast(id_hashes, attempts.count()):
        # A single late row pulls in an entire date partition. Prefilter it to keep it out of the shuffle.
        existing = existing.join(
            broadcast(id_hashes), xxhash64("attempt_id") == col("id_hash"), "left_semi"
        )
    join_condition = [
        events[name].eqNullSafe(existing[name]) for name in ATTEMPT_EVENTS.key
    ]
    table.append(events.join(existing, join_condition, "left_anti"))


def update_occupancy(warehouse: Warehouse, attempts: DataFrame, batch_id: int) -> None:
    """Update the delivery count and fill rate per site and day, with no cutoff for late data."""

    def aggregate_occupancy(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*LIVE_OCCUPANCY.key).agg(
            F.sum("daily_deliveries").alias("daily_deliveries"),
            F.max("last_delivery_time").alias("last_delivery_time"),
        )
        return with_fill_rate(totals, warehouse.sites)

    deliveries = site_deliveries(attempts).withColumns(
        {"daily_deliveries": lit(1), "last_delivery_time": col("attempt_time")}
    )
    merge_batch(
        warehouse.table(LIVE_OCCUPANCY), deliveries, aggregate_occupancy, batch_id
    )


def update_capacity_alerts(
    warehouse: Warehouse,
    attempts: DataFrame,
    batch_id: int,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Upsert one alert per site and day above the threshold, recording when it was crossed and capacity was reached.

    Late data can move those times earlier, so delivery counts are stored per minute. This bounds the state at
    1,440 rows per site and day, regardless of parcel volume.
    """

    def sum_deliveries(df: DataFrame) -> DataFrame:
        return df.groupBy(*DELIVERIES_BY_MINUTE.key).agg(
            F.sum("deliveries").alias("deliveries")
        )

    table = warehouse.table(DELIVERIES_BY_MINUTE)
    days = merge_batch(
        table,
        site_deliveries(attempts).withColumn("deliveries", lit(1)),
        sum_deliveries,
        batch_id,
    )
    running_total = col("so_far")
    capacity = col("capacity")
    alerts = (
        with_capacity(table.read_days(days), warehouse.sites)
        .withColumn(
            "so_far",
            F.sum("deliveries").over(
                Window.partitionBy(*OCCUPANCY.key).orderBy("attempt_time")
            ),
        )
        .filter(running_total / capacity > threshold)
        .groupBy("site_id", col("occupancy_date").alias("alert_date"), "capacity")
        .agg(
            F.min("attempt_time").alias("alert_time"),
            F.min(when(running_total >= capacity, col("attempt_time"))).alias(
                "full_time"
            ),
            F.max(running_total).alias("daily_deliveries"),
        )
    )
    warehouse.table(CAPACITY_ALERTS).put(alerts)


EVENT_STREAM = Stream(ATTEMPTS, ATTEMPT_EVENTS, land_new_events)
OCCUPANCY_STREAM = Stream(ATTEMPTS, LIVE_OCCUPANCY, update_occupancy)
ALERT_STREAM = Stream(ATTEMPTS, CAPACITY_ALERTS, update_capacity_alerts)
