"""Queries for data quality checks and profiling."""

from pyspark.sql import DataFrame, SparkSession

from sitecast.jobs import reporting
from sitecast.quality import constraints, labels, profiles
from sitecast.quality.staging import ATTEMPT_FEED, PARCEL_FEED, Feed
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import ScratchWarehouse


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full data quality report for the source tables and return the per-table overview."""
    warehouse = ScratchWarehouse(spark, data_dir)
    return reporting.write_quality_report(warehouse.source, warehouse)


def validate_staged_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged parcels into typed rows, reporting the first invalid field of each rejected row."""
    return _validate(ScratchWarehouse(spark, data_dir), PARCEL_FEED)


def validate_staged_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged attempts into typed rows, reporting the first invalid field of each rejected row."""
    return _validate(ScratchWarehouse(spark, data_dir), ATTEMPT_FEED)


def validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the declared unique and foreign keys, which the storage layer does not enforce."""
    return constraints.check_constraints(TableReader(spark, data_dir))


def reconcile_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile site reports with the carrier's deliveries to find missing and implausibly low reports."""
    tables = TableReader(spark, data_dir)
    return labels.audit_reports(
        tables.occupancy, tables.attempts, tables.sites, tables.ingest_log
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each column in the four core tables."""
    return profiles.Profile(TableReader(spark, data_dir)).columns()


def profile_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site counts per type and the capacity range."""
    return profiles.Profile(TableReader(spark, data_dir)).sites()


def profile_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the parcel size distribution, distinct tracking numbers, date range and weights."""
    return profiles.Profile(TableReader(spark, data_dir)).parcels()


def profile_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the status and attempt number distributions, attempts per parcel and no-capacity failures."""
    return profiles.Profile(TableReader(spark, data_dir)).attempts()


def final_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of parcels by final delivery status."""
    return profiles.Profile(TableReader(spark, data_dir)).final_outcomes()


def site_redirections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempts routed to each site and compute its share of all redirections."""
    return profiles.Profile(TableReader(spark, data_dir)).redirections()


def profile_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the stored fill rates and daily deliveries."""
    return profiles.Profile(TableReader(spark, data_dir)).occupancy()


def approx_distinct_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct parcel counts and attempts per parcel, by month and overall."""
    return profiles.estimate_distinct_parcels(TableReader(spark, data_dir))


def _validate(warehouse: ScratchWarehouse, feed: Feed) -> DataFrame:
    """Parse an entire staging table and quarantine the rejected rows with their raw values."""
    staged_df = warehouse.source.read(feed.staged)
    warehouse.table(feed.rejects).put(feed.rejected_rows(staged_df))
    return feed.convert(staged_df).drop("batch_date")
