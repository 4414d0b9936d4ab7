"""Feature and concept drift detection relative to the training period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    date_sub,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    var_pop,
    weekday,
    when,
)

from sitecast.features.surroundings import parcel_demand
from sitecast.functions import metrics
from sitecast.network.occupancy import settled_occupancy
from sitecast.operators.periods import explode_by_period, last_day_subquery
from sitecast.settings import BASE, Period, SplitDays

DRIFT_THRESHOLD = 0.2
"""By convention, a population stability index (PSI) above this value indicates significant drift."""

# Edges between the six histogram bins of each monitored feature.
FILL_RATE_EDGES = (0.2, 0.4, 0.6, 0.8, 1.0)
DELIVERY_EDGES = (5, 10, 20, 40, 80)
DEMAND_EDGES = (2, 4, 8, 16, 32)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def feature_drift(
    occupancy: DataFrame,
    parcels: DataFrame,
    sites: DataFrame,
    split_days: SplitDays = BASE.split_days,
) -> DataFrame:
    """Compute the PSI of fill rate, deliveries and demand between the training and test periods."""
    end_date = last_day_subquery(occupancy, "occupancy_date")
    periods = _compared_periods(split_days)
    reports = explode_by_period(
        settled_occupancy(occupancy), "occupancy_date", end_date, periods, "period_name"
    )
    demand = explode_by_period(
        parcel_demand(parcels, sites), "feature_date", end_date, periods, "period_name"
    )
    return (
        _compute_psi(
            reports, {"fill_rate": FILL_RATE_EDGES, "daily_deliveries": DELIVERY_EDGES}
        )
        .unionByName(_compute_psi(demand, {"daily_parcel_demand": DEMAND_EDGES}))
        .withColumn("is_drifted", col("psi") > DRIFT_THRESHOLD)
    )


def concept_drift(
    occupancy: DataFrame, sites: DataFrame, split_days: SplitDays = BASE.split_days
) -> DataFrame:
    """Regress the fill rate on its 7-day lag per site type, for the baseline and current periods."""
    end_date = last_day_subquery(occupancy, "occupancy_date")
    periods = _compared_periods(split_days)
    reports = occupancy.filter(
        col("occupancy_date") >= date_sub(end_date, periods["baseline"].oldest + 7)
    )
    lag_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("occupancy_date"))
        .rangeBetween(-7, -7)
    )
    x, y = col("previous"), col("fill_rate")
    pairs = (
        settled_occupancy(reports)
        .withColumn("previous", F.max(y).over(lag_window))
        .filter(x.isNotNull())
        .join(sites.select("site_id", "site_type"), "site_id")
    )
    slope = try_divide(covar_pop(x, y), var_pop(x))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return (
        explode_by_period(pairs, "occupancy_date", end_date, periods, "period_name")
        .groupBy("site_type", "period_name")
        .agg(
            count("*").alias("pair_count"),
            avg(x).alias("avg_previous"),
            avg(y).alias("avg_fill_rate"),
            when(metrics.has_multiple_values(x), slope).alias("slope"),
            when(
                metrics.has_multiple_values(x) & metrics.has_multiple_values(y),
                correlation,
            ).alias("correlation"),
        )
    )


def weekly_fill_rate_quantiles(occupancy: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 fill rates per site type and week, using mergeable sketches."""
    week_start = date_sub("occupancy_date", weekday("occupancy_date"))
    quantiles = percentile_approx("fill_rate", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        settled_occupancy(occupancy)
        .join(sites.select("site_id", "site_type"), "site_id")
        .groupBy("site_type", week_start.alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            quantiles[0].alias("p10_fill_rate"),
            quantiles[1].alias("p50_fill_rate"),
            quantiles[2].alias("p90_fill_rate"),
        )
    )


def _compared_periods(split_days: SplitDays) -> dict[str, Period]:
    return {
        "baseline": split_days.periods["train"],
        "current": split_days.periods["test"],
    }


def _compute_psi(df: DataFrame, bin_edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Return one PSI row per feature, even for empty input. All histograms are built in a single pass."""

    def build_histograms(feature: str) -> Column:
        by_period = {
            name: when(col("period_name") == name, col(feature))
            for name in ("baseline", "current")
        }
        counts = (
            metrics.histogram(value, bin_edges[feature]).alias(name)
            for name, value in by_period.items()
        )
        return struct(lit(feature).alias("feature_name"), *counts)

    baseline = col("baseline")
    current = col("current")
    return (
        df.agg(array(*map(build_histograms, bin_edges)).alias("features"))
        .select(inline("features"))
        .select(
            "feature_name",
            metrics.array_sum(baseline).cast("bigint").alias("baseline_rows"),
            metrics.array_sum(current).cast("bigint").alias("current_rows"),
            metrics.population_stability_index(baseline, current).alias("psi"),
        )
    )
