"""Features derived from each site's fill rate history.

All windows run over deduplicated reports, so a task processes at most one row per site and calendar day,
regardless of how often a report was resent. Functions given a ``summary`` skip reports before its cutoff and
return the same rows as a full computation from that date onward.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofweek,
    explode,
    floor,
    lag,
    lit,
    sequence,
    stddev_samp,
    when,
)

from sitecast.features.summary import LONG_WINDOW, SITE_WEEKDAY_KEY, HistorySummary
from sitecast.functions import moments
from sitecast.functions.dates import (
    calendar_features,
    date_literal,
    is_in_date_range,
    is_weekday_in_range,
)
from sitecast.functions.metrics import to_indicator
from sitecast.network.occupancy import settled_occupancy
from sitecast.operators.periods import last_day_subquery
from sitecast.settings import HISTORY_START

# Inclusive fill rate thresholds for the high-capacity and over-capacity flags.
HIGH_FILL_RATE = 0.8
FULL_FILL_RATE = 1.0

SHORT_WINDOW = 7

# Reports compress so well that sizing partitions by shuffle bytes would leave each task sorting many millions of rows.
_REPORTS_PER_TASK = 500_000


def historical_features(
    occupancy: DataFrame,
    start: date = HISTORY_START,
    *,
    summary: HistorySummary | None = None,
) -> DataFrame:
    """Compute rolling averages, volatility, changes and capacity flags for each reported site and day.

    Windows are row-based (reports, not calendar days) and include the current day, so these features are only
    available once the day has ended. Use :func:`leak_free_features` for forecasting.
    """
    reports = _select_reports_since(
        summary.with_later(occupancy) if summary else occupancy, start
    )
    features_df = reports.select(
        *_key_columns(), "daily_deliveries", *_trend_features(rows_back=0)
    )
    return (
        features_df.filter(is_in_date_range("feature_date", summary.cutoff, None))
        if summary
        else features_df
    )


def temporal_features(
    occupancy: DataFrame,
    start: date = HISTORY_START,
    *,
    summary: HistorySummary | None = None,
) -> DataFrame:
    """Compute calendar features and each site's weekday fill rate statistics over its full history."""
    if summary:
        return add_temporal_features(
            _select_reports_since(occupancy, summary.cutoff),
            summary.weekdays_with_later(occupancy),
        )
    calendar = calendar_features(col("feature_date"))
    return (
        _select_reports_since(occupancy, start)
        .withColumns(calendar)
        .select(*_key_columns(), *calendar, *_weekday_profile_over_window())
    )


def add_temporal_features(
    site_days: DataFrame, weekday_moments: DataFrame
) -> DataFrame:
    """Compute :func:`temporal_features` for the given sites and days from precomputed weekday moments."""
    calendar = calendar_features(col("feature_date"))
    joined_df = site_days.withColumns(calendar).join(weekday_moments, SITE_WEEKDAY_KEY)
    return joined_df.select(
        *_key_columns(), *calendar, *_profile_from_moments(col("moments"))
    )


def reported_day_features(
    occupancy: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Compute the historical and temporal features in a single pass over each site's reports."""
    calendar = calendar_features(col("feature_date"))
    num_partitions = max(
        occupancy.sparkSession.sparkContext.defaultParallelism,
        occupancy.count() // _REPORTS_PER_TASK,
    )
    reports = (
        _select_reports_since(occupancy, start)
        .repartition(num_partitions, "site_id")
        .withColumns(calendar)
    )
    trends = _trend_features(rows_back=0)
    return reports.select(
        *_key_columns(),
        "daily_deliveries",
        *trends,
        *calendar,
        *_weekday_profile_over_window(),
    )


def compute_weekday_profile(
    occupancy: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Compute the weekday statistics of :func:`temporal_features`, with one row per site and weekday."""
    weekday = dayofweek("feature_date").alias("day_of_week")
    return (
        _select_reports_since(occupancy, start)
        .groupBy("site_id", weekday)
        .agg(
            count("*").alias("days_reported"),
            avg("fill_rate").alias("avg_fill_rate_by_dow"),
            stddev_samp("fill_rate").alias("stddev_fill_rate_by_dow"),
        )
    )


def leak_free_features(
    occupancy: DataFrame,
    sites: DataFrame,
    first: date | None = None,
    last: date | None = None,
    start: date = HISTORY_START,
    *,
    summary: HistorySummary | None = None,
) -> DataFrame:
    """Compute point-in-time history features for every site and calendar day, using only prior days.

    The features are available at the start of the day and are identical in training and scoring. Days without a
    report are zero-filled. The output covers ``first`` (default: the start of history) through ``last`` (default:
    the day after the latest report).

    Only the requested days and the preceding month are generated and sorted. Older reports only affect the weekday
    profile. Without a ``summary``, they are filtered to the requested weekdays and aggregated into moments.
    """
    lookback_start = max(start, first - timedelta(LONG_WINDOW)) if first else start
    if summary:
        occupancy = summary.with_later(occupancy)
        lookback_start = min(lookback_start, summary.cutoff)
        first = max(first or start, summary.cutoff)
    elif lookback_start > start:
        summary = HistorySummary.of(occupancy, lookback_start, start)
    default_end_date = date_add(last_day_subquery(occupancy, "occupancy_date"), 1)
    days = _fill_missing_days(
        _select_reports_since(occupancy, lookback_start),
        sites,
        date_literal(lookback_start),
        default_end_date if last is None else date_literal(last),
    ).withColumn("day_of_week", dayofweek("feature_date"))
    prior_weekday_window = (
        Window.partitionBy(SITE_WEEKDAY_KEY)
        .orderBy("feature_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Repartition by site so the trend and weekday windows share one shuffle.
    if summary:
        summary_moments = summary.weekdays.filter(
            is_weekday_in_range(col("day_of_week"), first, last)
        )
        days = days.join(summary_moments, SITE_WEEKDAY_KEY, "left").repartition(
            "site_id"
        )
        days = _add_cumulative_weekday_moments(
            days, prior_weekday_window, summary.cutoff, start
        )
        profile = _profile_from_moments(col("moments"))
    else:
        days = days.repartition("site_id")
        profile = _weekday_profile_over_window(prior_weekday_window)
    prev_deliveries = (
        lag("daily_deliveries").over(_site_date_window()).alias("prev_deliveries")
    )
    features_df = days.select(
        "site_id",
        "feature_date",
        prev_deliveries,
        *_trend_features(rows_back=1),
        *profile,
    )
    return features_df.filter(is_in_date_range("feature_date", first, None))


def _key_columns() -> list[Column]:
    return [
        col("site_id"),
        col("feature_date"),
        col("feature_date").alias("updated_at"),
    ]


def _site_date_window() -> WindowSpec:
    return Window.partitionBy("site_id").orderBy("feature_date")


def _select_reports_since(occupancy: DataFrame, start: date) -> DataFrame:
    reports = settled_occupancy(
        occupancy.filter(col("occupancy_date") >= date_literal(start))
    )
    return reports.select(
        "site_id",
        col("occupancy_date").alias("feature_date"),
        "daily_deliveries",
        "fill_rate",
    )


def _trend_features(rows_back: int) -> list[Column]:
    """Build rolling statistics and changes lagged by ``rows_back`` rows, and capacity flags lagged by one row."""
    site_window = _site_date_window()
    short_window = site_window.rowsBetween(1 - SHORT_WINDOW - rows_back, -rows_back)
    long_window = site_window.rowsBetween(1 - LONG_WINDOW - rows_back, -rows_back)

    def lag_fill_rate(offset: int) -> Column:
        return (
            lag("fill_rate", offset).over(site_window) if offset else col("fill_rate")
        )

    return [
        avg("fill_rate").over(short_window).alias("fill_rate_7d_avg"),
        avg("fill_rate").over(long_window).alias("fill_rate_30d_avg"),
        stddev_samp("fill_rate").over(short_window).alias("fill_rate_7d_stddev"),
        (lag_fill_rate(rows_back) - lag_fill_rate(rows_back + 1)).alias(
            "fill_rate_1d_change"
        ),
        (lag_fill_rate(rows_back) - lag_fill_rate(rows_back + SHORT_WINDOW)).alias(
            "fill_rate_7d_change"
        ),
        to_indicator(lag_fill_rate(1) >= HIGH_FILL_RATE).alias("is_high_capacity"),
        to_indicator(lag_fill_rate(1) >= FULL_FILL_RATE).alias("is_over_capacity"),
    ]


def _weekday_profile_over_window(days: WindowSpec | None = None) -> list[Column]:
    """Build the weekday profile over the ``days`` window (default: all reports for the same site and weekday)."""
    days = days or Window.partitionBy(SITE_WEEKDAY_KEY)
    return _alias_profile_columns(
        avg("fill_rate").over(days), stddev_samp("fill_rate").over(days)
    )


def _profile_from_moments(weekday_moments: Column) -> list[Column]:
    return _alias_profile_columns(
        moments.mean(weekday_moments), moments.sample_stddev(weekday_moments)
    )


def _alias_profile_columns(mean: Column, stddev: Column) -> list[Column]:
    return [mean.alias("avg_fill_rate_by_dow"), stddev.alias("stddev_fill_rate_by_dow")]


def _add_cumulative_weekday_moments(
    days: DataFrame, earlier: WindowSpec, cutoff: date, start: date
) -> DataFrame:
    """Merge the pre-cutoff ``moments`` with the running moments since the cutoff, counting missing days as zero."""
    rate_since_cutoff = when(
        is_in_date_range("feature_date", cutoff, None), col("fill_rate")
    )
    elapsed_weeks = floor(datediff("feature_date", date_literal(start)) / 7)
    missing_day_moments = moments.from_zeros(
        elapsed_weeks - coalesce("moments.count", lit(0))
    )
    return (
        days.withColumn("since_cutoff", moments.measure(rate_since_cutoff, earlier))
        .withColumn("moments", moments.merge(col("moments"), col("since_cutoff")))
        .withColumn("moments", moments.merge(col("moments"), missing_day_moments))
    )


def _fill_missing_days(
    reports: DataFrame, sites: DataFrame, first: Column, last: Column
) -> DataFrame:
    """Return one row per known site and day from ``first`` to ``last``, zero-filling days without a report."""
    date_spine = (
        sites.select("site_id", last.alias("last_day"))
        .filter(col("last_day") >= first)
        .select(
            "site_id", explode(sequence(first, col("last_day"))).alias("feature_date")
        )
    )
    return date_spine.join(reports, ["site_id", "feature_date"], "left").fillna(
        0, ["daily_deliveries", "fill_rate"]
    )
