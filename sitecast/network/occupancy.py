"""Daily occupancy: aggregation from delivery attempts, and deduplication and lookup of site reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from sitecast.operators.aggregates import greatest_per_key
from sitecast.operators.asof import asof_join
from sitecast.sources.schemas import DELIVERED_TO_SITE, OCCUPANCY

REPORT_PRECEDENCE = ("created_at", "fill_rate", "daily_deliveries")
"""Ordering columns for deduplicating reports per site and day. The report with the greatest values is kept."""


def site_deliveries(attempts: DataFrame) -> DataFrame:
    """Filter to attempts delivered to a site, renaming ``attempt_date`` to ``occupancy_date``."""
    is_site_delivery = (col("delivery_status") == DELIVERED_TO_SITE) & col(
        "site_id"
    ).isNotNull()
    return attempts.filter(is_site_delivery).withColumnRenamed(
        "attempt_date", "occupancy_date"
    )


def with_capacity(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add site capacity, dropping rows whose fill rate is undefined (unknown site or no positive capacity)."""
    return df.join(
        sites.filter(col("capacity") > 0).select("site_id", "capacity"), "site_id"
    )


def with_fill_rate(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``fill_rate`` as ``daily_deliveries`` divided by capacity. The value can exceed 1."""
    fill_rate = col("daily_deliveries") / col("capacity")
    return (
        with_capacity(counts, sites).withColumn("fill_rate", fill_rate).drop("capacity")
    )


def count_occupancy(attempts: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute non-cumulative delivery counts and fill rates per site and day, omitting days without deliveries."""
    counts = (
        site_deliveries(attempts)
        .groupBy(*OCCUPANCY.key)
        .agg(count("*").alias("daily_deliveries"))
    )
    return with_fill_rate(counts, sites)


def settled_occupancy(occupancy: DataFrame) -> DataFrame:
    """Deduplicate to the latest report per site and day, so corrections supersede earlier reports."""
    return greatest_per_key(occupancy, OCCUPANCY.key, REPORT_PRECEDENCE)


def occupancy_as_of(
    df: DataFrame, occupancy: DataFrame, date_col: str, *, strict: bool = False
) -> DataFrame:
    """Join each row to its site's latest deduplicated report as of ``date_col``, excluding that date if ``strict``."""
    reports = occupancy.select(*OCCUPANCY.key, *REPORT_PRECEDENCE)
    return asof_join(
        df, reports, ["site_id"], date_col, "occupancy_date", strict=strict
    )
