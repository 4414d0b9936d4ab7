"""Parcel destination lookups, and parcel-to-site and site-to-site proximity joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from sitecast.functions.geo import Point, SphereGrid
from sitecast.operators.aggregates import least_per_key
from sitecast.operators.asof import carry_forward
from sitecast.operators.spatial import radius_join
from sitecast.settings import NEARBY_METRES
from sitecast.sources.schemas import DESTINATION, SITE_LOCATION

PARCEL_DAY = ("tracking_number", "attempt_date")


def with_destination(parcel_days: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add the destination to rows that are unique per tracking number and attempt date.

    Tracking numbers are reused, so each row matches the latest parcel created on or before its attempt date.
    Unmatched rows are dropped.
    """
    destinations = parcels.select("tracking_number", "created_date", *DESTINATION)
    joined = carry_forward(
        parcel_days, destinations, ["tracking_number"], "attempt_date", "created_date"
    )
    return joined.filter(col("created_date").isNotNull()).drop("created_date")


def sites_near_parcels(
    parcels: DataFrame, sites: DataFrame, radius_m: float = NEARBY_METRES
) -> DataFrame:
    """Return one row for each parcel record and site within ``radius_m`` of its destination."""
    pairs = radius_join(
        parcels.select("tracking_number", "created_date", *DESTINATION),
        DESTINATION,
        sites.select("site_id", *SITE_LOCATION),
        SITE_LOCATION,
        SphereGrid(radius_m),
        "distance_m",
    )
    return pairs.drop(*DESTINATION, *SITE_LOCATION)


def sites_near_sites(sites: DataFrame, radius_m: float = NEARBY_METRES) -> DataFrame:
    """Return every pair of distinct sites within ``radius_m`` of each other, in both directions."""
    neighbor_point = Point("neighbor_lat", "neighbor_lon")
    neighbors = sites.select("site_id", "capacity", *SITE_LOCATION).toDF(
        "neighbor_id", "neighbor_capacity", *neighbor_point
    )
    pairs = radius_join(
        sites.select("site_id", *SITE_LOCATION),
        SITE_LOCATION,
        neighbors,
        neighbor_point,
        SphereGrid(radius_m),
        "distance_m",
    )
    non_self_pairs = pairs.filter(col("site_id") != col("neighbor_id"))
    return non_self_pairs.select(
        "site_id", "neighbor_id", "distance_m", "neighbor_capacity"
    )


def demand_at_nearest_site(
    parcels: DataFrame, sites: DataFrame, radius_m: float = NEARBY_METRES
) -> DataFrame:
    """Count parcels per site and day, assigning each to its nearest site in range and breaking ties by lowest ID."""
    demand_keys = [*DESTINATION, "created_date"]
    demand = parcels.groupBy(*demand_keys).agg(count("*").alias("parcels"))
    # Deduplicate co-located sites before the join, since the tie-break always selects the lowest ID.
    candidate_sites = least_per_key(sites, SITE_LOCATION, ["site_id", "capacity"])
    pairs = radius_join(
        demand,
        DESTINATION,
        candidate_sites,
        SITE_LOCATION,
        SphereGrid(radius_m),
        "distance_m",
    )
    nearest = least_per_key(
        pairs, [*demand_keys, "parcels"], ["distance_m", "site_id", "capacity"]
    )
    parcel_demand = F.sum("parcels")
    capacity = F.max("capacity")
    return nearest.groupBy("site_id", "created_date").agg(
        parcel_demand.alias("parcel_demand"),
        (F.sum(col("distance_m") * col("parcels")) / parcel_demand).alias(
            "avg_distance_m"
        ),
        when(capacity > 0, parcel_demand / capacity).alias("demand_per_capacity"),
    )
