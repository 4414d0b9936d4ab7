"""Reconcile training labels with the carrier's delivery records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from sitecast.functions.dates import is_in_dates
from sitecast.monitoring.ingest import find_open_days
from sitecast.network.occupancy import count_occupancy, settled_occupancy
from sitecast.operators.periods import distinct_days
from sitecast.sources.schemas import OCCUPANCY


def audit_reports(
    occupancy_df: DataFrame,
    attempts_df: DataFrame,
    sites_df: DataFrame,
    ingest_log_df: DataFrame,
) -> DataFrame:
    """Return a ``finding`` for each site and day that has an occupancy report or carrier deliveries.

    Sites count parcels from all carriers, so a report is REPORT_TOO_LOW if it is below this carrier's count and
    CONSISTENT otherwise. Deliveries without a report are REPORT_AWAITED while the day is open and REPORT_MISSING
    otherwise. ``fill_rate_gap`` is the reported fill rate minus the fill rate derived from this carrier's deliveries.
    Both sides are reduced to one row per site and day first, so high-volume sites do not skew the join.
    """
    reported_df = settled_occupancy(occupancy_df).withColumnRenamed(
        "daily_deliveries", "reported_deliveries"
    )
    carrier_df = count_occupancy(attempts_df, sites_df).withColumnsRenamed(
        {"daily_deliveries": "own_deliveries", "fill_rate": "own_fill_rate"}
    )
    is_open = is_in_dates(
        "occupancy_date", distinct_days(find_open_days(ingest_log_df), "batch_date")
    )
    finding = (
        when(
            col("reported_deliveries").isNull(),
            when(is_open, "REPORT_AWAITED").otherwise("REPORT_MISSING"),
        )
        .when(col("own_deliveries") > col("reported_deliveries"), "REPORT_TOO_LOW")
        .otherwise("CONSISTENT")
    )
    return reported_df.join(carrier_df, list(OCCUPANCY.key), "full").select(
        *OCCUPANCY.key,
        "reported_deliveries",
        "own_deliveries",
        (col("fill_rate") - coalesce("own_fill_rate", lit(0.0))).alias("fill_rate_gap"),
        finding.alias("finding"),
    )
