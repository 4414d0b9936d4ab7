"""Queries for occupancy, distances and redirections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from sitecast.network import destinations, occupancy
from sitecast.sources.tables import TableReader


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery count and fill rate per site and day."""
    tables = TableReader(spark, data_dir)
    return occupancy.count_occupancy(tables.attempts, tables.sites)


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivery attempt to its site's latest occupancy on or before the attempt date."""
    tables = TableReader(spark, data_dir)
    attempts_df = tables.attempts.select("attempt_id", "site_id", "attempt_date")
    return occupancy.occupancy_as_of(
        attempts_df, tables.occupancy, "attempt_date"
    ).select(
        *attempts_df.columns,
        "occupancy_date",
        "daily_deliveries",
        "fill_rate",
        datediff("attempt_date", "occupancy_date").alias("age_days"),
    )


def neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ordered pairs of distinct sites within 1 km, with their distance."""
    return destinations.sites_near_sites(TableReader(spark, data_dir).sites)


def radius_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each parcel to every site within 1 km of its destination."""
    tables = TableReader(spark, data_dir)
    return destinations.sites_near_parcels(tables.parcels, tables.sites)


def nearest_site_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand, assigning each parcel to its nearest site within 1 km to avoid double counting."""
    tables = TableReader(spark, data_dir)
    return destinations.demand_at_nearest_site(tables.parcels, tables.sites)
