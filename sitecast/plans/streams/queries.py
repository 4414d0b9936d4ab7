"""Queries that stream an entire source table and return the resulting sink table."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from sitecast.sources.schemas import PREDICTIONS, TableSpec
from sitecast.sources.warehouse import ScratchWarehouse
from sitecast.streaming import accuracy, attempts, demand, status
from sitecast.streaming.batches import Stream


def stream_attempt_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scanner events into a table, deduplicating resent events."""
    return _run(attempts.EVENT_STREAM, spark, data_dir)


def stream_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each site's daily deliveries and fill rate from the attempt stream."""
    return _run(attempts.OCCUPANCY_STREAM, spark, data_dir)


def stream_parcel_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each parcel's latest delivery status, handling late and out-of-order attempts."""
    return _run(status.STATUS_STREAM, spark, data_dir)


def stream_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per site and day as soon as streamed deliveries exceed 85% of capacity."""
    return _run(attempts.ALERT_STREAM, spark, data_dir)


def stream_parcel_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each site's daily demand feature from the parcel stream."""
    return _run(demand.DEMAND_STREAM, spark, data_dir)


def stream_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily accuracy per model version from streamed occupancy reports and corrections."""
    return _run(accuracy.ACCURACY_STREAM, spark, data_dir, copies=[PREDICTIONS])


def _run(
    stream: Stream,
    spark: SparkSession,
    data_dir: str,
    copies: Collection[TableSpec] = (),
) -> DataFrame:
    warehouse = ScratchWarehouse(spark, data_dir, copies)
    return stream.catch_up(warehouse.source, warehouse)
