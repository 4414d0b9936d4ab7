"""Incremental updates of stored feature views for new, late-arriving, corrected and deleted source rows."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, struct, when

from sitecast.features.history import historical_features, add_temporal_features
from sitecast.features.summary import LONG_WINDOW
from sitecast.features.summary_store import compute_days, summary_for
from sitecast.features.views import (
    HISTORICAL,
    TEMPORAL,
    TIME_COLUMN,
    VIEW_KEY,
    FeatureView,
    ChangeScope,
)
from sitecast.functions.dates import date_literal, is_in_dates
from sitecast.operators.joins import broadcast_if_small
from sitecast.operators.periods import distinct_days, last_day
from sitecast.session import checkpoint
from sitecast.settings import HISTORY_START
from sitecast.sources.schemas import OCCUPANCY
from sitecast.sources.stored import StoredTable
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse

# Windows are row-based. This lookback fills the longest window for a site that reports on half of all days.
_USUAL_LOOKBACK_DAYS = 2 * LONG_WINDOW


def update_days(
    view: FeatureView,
    table: StoredTable,
    warehouse: Warehouse,
    changed_days: Sequence[date],
    parameters: Mapping,
) -> None:
    """Incrementally update a stored view to match a full rebuild. ``changed_days`` must be sorted ascending."""
    if view.reach is ChangeScope.OWN_DAY:
        table.rewrite(
            view.compute(warehouse, **parameters).filter(
                is_in_dates(TIME_COLUMN, changed_days)
            ),
            changed_days,
        )
    elif view.reach is ChangeScope.SAME_WEEKDAY:
        _update_weekday_profiles(view, table, warehouse, changed_days, parameters)
    elif (
        view is HISTORICAL
        and not parameters
        and not _has_deleted_reports(table, warehouse, changed_days)
    ):
        summary = summary_for(warehouse, changed_days[0])
        occupancy = (
            summary.with_later(warehouse.occupancy) if summary else warehouse.occupancy
        )
        merge_new_reports(table, occupancy, is_in_dates("occupancy_date", changed_days))
    else:
        first = (
            _first_forecast_day_affected(table, warehouse, changed_days[0])
            if view.takes_range
            else changed_days[0]
        )
        stale_days = [day for day in table.days() if first is None or day >= first]
        table.rewrite(
            compute_days(view, warehouse, first, None, **parameters), stale_days
        )


def merge_new_reports(
    table: StoredTable, occupancy: DataFrame, is_new: Column
) -> DataFrame:
    """Upsert features into a stored historical view that was built without the reports matching ``is_new``.

    A report only affects its own site's features from its date onward. Only those rows are recomputed, using the
    required lookback, and only date partitions with changed values are rewritten.

    Returns:
        The view's rows from each affected site's first affected day onward, with ``change_type`` INSERT or UPDATE.
    """
    stored_df = table.read()
    affected_sites = _find_affected_sites(stored_df, occupancy.filter(is_new))
    site_bounds = broadcast_if_small(affected_sites)
    required_reports = occupancy.join(site_bounds, "site_id").filter(
        col("occupancy_date") >= col("needed_from")
    )
    recomputed_df = (
        historical_features(required_reports)
        .join(site_bounds, "site_id")
        .filter(f"{TIME_COLUMN} >= first_touched")
    )
    feature_struct = struct(*HISTORICAL.features)
    previous_df = _filter_from_earliest_date(
        stored_df, affected_sites, "first_touched"
    ).select(*VIEW_KEY, feature_struct.alias("before"))
    merged_df = checkpoint(
        recomputed_df.join(previous_df, list(VIEW_KEY), "left").select(
            *table.spec.columns,
            when(col("before").isNull(), "INSERT")
            .otherwise("UPDATE")
            .alias("change_type"),
            feature_struct.eqNullSafe(col("before")).alias("is_unchanged"),
        )
    )
    table.upsert(merged_df.filter(~col("is_unchanged")))
    refreshed_df = table.read_days(distinct_days(merged_df, TIME_COLUMN)).select(
        *VIEW_KEY, *HISTORICAL.features
    )
    return merged_df.select(*VIEW_KEY, "change_type").join(refreshed_df, list(VIEW_KEY))


def _update_weekday_profiles(
    view: FeatureView,
    table: StoredTable,
    warehouse: Warehouse,
    changed_days: Sequence[date],
    parameters: Mapping,
) -> None:
    """Rewrite all days on the affected weekdays, using the summary where possible to avoid reading old reports."""
    weekdays = {day.weekday() for day in changed_days}
    affected_days = sorted(
        day for day in {*table.days(), *changed_days} if day.weekday() in weekdays
    )
    if (
        view is TEMPORAL
        and not parameters
        and (summary := summary_for(warehouse, changed_days[0]))
    ):
        stored_keys = table.read_days(
            [day for day in affected_days if day < summary.cutoff]
        ).select(*VIEW_KEY)
        recent_reports = warehouse.read_days(
            OCCUPANCY, [day for day in affected_days if day >= summary.cutoff]
        )
        site_days = stored_keys.union(recent_reports.select(*OCCUPANCY.key).distinct())
        features_df = add_temporal_features(
            site_days, summary.weekdays_with_later(recent_reports)
        )
    else:
        features_df = view.compute(warehouse, **parameters).filter(
            is_in_dates(TIME_COLUMN, affected_days)
        )
    table.rewrite(features_df, affected_days)


def _has_deleted_reports(
    table: StoredTable, reader: TableReader, days: Sequence[date]
) -> bool:
    source_keys = (
        reader.read_days(OCCUPANCY, days)
        .select(*OCCUPANCY.key)
        .toDF(*VIEW_KEY)
        .distinct()
    )
    return (
        not table.read_days(days)
        .join(source_keys, list(VIEW_KEY), "left_anti")
        .isEmpty()
    )


def _first_forecast_day_affected(
    table: StoredTable, reader: TableReader, first_changed: date
) -> date | None:
    """Return the first day to recompute in a point-in-time view, or None to recompute all days.

    The view ends the day after the latest report, and that date may have moved forward or backward.
    """
    if (last_stored_day := table.last_day()) is None:
        return None
    unchanged_through = min(first_changed, last_stored_day)
    recent_reports = reader.occupancy.filter(
        col("occupancy_date") >= date_literal(unchanged_through - timedelta(1))
    )
    last_report_day = last_day(recent_reports, "occupancy_date") or last_day(
        reader.occupancy, "occupancy_date"
    )
    return last_report_day and min(
        unchanged_through, last_report_day + timedelta(1)
    ) + timedelta(1)


def _find_affected_sites(stored_df: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Return each site's first affected day (``first_touched``) and required history start (``needed_from``).

    Sites with too few reports in the default lookback to fill the windows fall back to their full history.
    """
    affected_sites = checkpoint(
        new_reports.filter(col("occupancy_date") >= date_literal(HISTORY_START))
        .groupBy("site_id")
        .agg(F.min("occupancy_date").alias("first_touched"))
        .withColumn("lookback_from", date_sub("first_touched", _USUAL_LOOKBACK_DAYS))
    )
    lookback_counts = (
        _filter_from_earliest_date(stored_df, affected_sites, "lookback_from")
        .join(affected_sites, "site_id")
        .filter(
            col(TIME_COLUMN).between(col("lookback_from"), date_sub("first_touched", 1))
        )
        .groupBy("site_id")
        .count()
    )
    has_enough_reports = col("count") >= LONG_WINDOW - 1
    needed_from = when(has_enough_reports, col("lookback_from")).otherwise(
        date_literal(HISTORY_START)
    )
    sites_with_counts = affected_sites.join(lookback_counts, "site_id", "left")
    return checkpoint(
        sites_with_counts.select(
            "site_id", "first_touched", needed_from.alias("needed_from")
        )
    )


def _filter_from_earliest_date(
    stored_df: DataFrame, affected_sites: DataFrame, date_column: str
) -> DataFrame:
    """Keep rows on or after the minimum ``date_column`` across affected sites, so older partitions are pruned."""
    return stored_df.filter(
        col(TIME_COLUMN) >= affected_sites.agg(F.min(date_column)).scalar()
    )
