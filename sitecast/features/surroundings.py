"""Geospatial features for each site: nearby competitors, parcel demand and home delivery success.

Inactive sites are included, and a parcel is counted for every site within the radius.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_date

from sitecast.functions.geo import SphereGrid
from sitecast.network.destinations import PARCEL_DAY, with_destination
from sitecast.operators.spatial import sum_within_radius
from sitecast.settings import NEARBY_METRES
from sitecast.sources.schemas import DELIVERED_TO_CUSTOMER, DESTINATION, SITE_LOCATION

# Added to the nearby capacity to avoid division by zero. An isolated site gets a very large ratio instead.
CAPACITY_EPSILON = 1e-9


def compute_competition_features(
    sites: DataFrame,
    metres: float = NEARBY_METRES,
    target_sites: DataFrame | None = None,
) -> DataFrame:
    """Return each site's location with the count and total capacity of the other sites within ``metres``.

    If ``target_sites`` is given, only those sites are returned.
    """
    centres = (sites if target_sites is None else target_sites).select(
        "site_id", "capacity", *SITE_LOCATION
    )
    sum_exprs = {"sites_in_range": lit(1), "capacity_in_range": col("capacity")}
    nearby_totals = sum_within_radius(
        sites,
        SITE_LOCATION,
        centres,
        SITE_LOCATION,
        SphereGrid(metres),
        sum_exprs,
        how="left",
    )
    # Subtract each site from its own totals. Sites with a placeholder location have null totals, which become zero.
    return nearby_totals.select(
        "site_id",
        *SITE_LOCATION,
        coalesce(col("sites_in_range") - 1, lit(0)).alias("num_nearby_competing_sites"),
        coalesce(col("capacity_in_range") - col("capacity"), lit(0)).alias(
            "total_nearby_site_capacity"
        ),
    )


def parcel_demand(
    parcels: DataFrame, sites: DataFrame, metres: float = NEARBY_METRES
) -> DataFrame:
    """Count the parcels with a destination near each site, by creation date. Days without parcels are omitted."""
    demand = _add_parcel_demand(
        sites.select("site_id", *SITE_LOCATION), parcels, metres
    )
    return demand.select("site_id", "feature_date", "daily_parcel_demand")


def geospatial_features(
    parcels: DataFrame, sites: DataFrame, metres: float = NEARBY_METRES
) -> DataFrame:
    """Compute competition, demand and the ratio of demand to competitor capacity per site and day with demand."""
    return add_demand_ratio(
        _add_parcel_demand(compute_competition_features(sites, metres), parcels, metres)
    )


def add_demand_ratio(df: DataFrame) -> DataFrame:
    """Add the demand-to-capacity ratio and select the output columns of :func:`geospatial_features`."""
    ratio = col("daily_parcel_demand") / (
        col("total_nearby_site_capacity") + CAPACITY_EPSILON
    )
    return df.select(
        "site_id",
        "feature_date",
        col("feature_date").alias("updated_at"),
        "num_nearby_competing_sites",
        "total_nearby_site_capacity",
        "daily_parcel_demand",
        ratio.alias("demand_capacity_ratio"),
    )


def delivery_success_features(
    attempts: DataFrame,
    parcels: DataFrame,
    sites: DataFrame,
    metres: float = NEARBY_METRES,
) -> DataFrame:
    """Compute daily delivery attempts near each site and the success rate over the previous seven days.

    Failed home deliveries lead to parcels being redirected to the site a few days later.
    """
    attempt_counts = attempts.groupBy(*PARCEL_DAY).agg(
        count("*").alias("tries"),
        count_if(col("delivery_status") == DELIVERED_TO_CUSTOMER).alias("successes"),
    )
    daily_totals = sum_within_radius(
        with_destination(attempt_counts, parcels),
        DESTINATION,
        sites.select("site_id", *SITE_LOCATION),
        SITE_LOCATION,
        SphereGrid(metres),
        {"nearby_attempts": col("tries"), "door_deliveries": col("successes")},
        by=["attempt_date"],
    )
    prev_7d_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("attempt_date"))
        .rangeBetween(-7, -1)
    )
    success_rate = F.sum("door_deliveries").over(prev_7d_window) / F.sum(
        "nearby_attempts"
    ).over(prev_7d_window)
    return daily_totals.select(
        "site_id",
        col("attempt_date").alias("feature_date"),
        "nearby_attempts",
        "door_deliveries",
        success_rate.alias("success_rate_prev_7d"),
    )


def _add_parcel_demand(
    sites: DataFrame, parcels: DataFrame, metres: float
) -> DataFrame:
    return sum_within_radius(
        parcels.withColumnRenamed("created_date", "feature_date"),
        DESTINATION,
        sites,
        SITE_LOCATION,
        SphereGrid(metres),
        {"daily_parcel_demand": lit(1)},
        by=["feature_date"],
    )
