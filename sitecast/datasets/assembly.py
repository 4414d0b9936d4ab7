"""Build spines of (site, date) rows and join features to them."""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from sitecast.features.views import TIME_COLUMN, VIEW_KEY, FeatureSet, FeatureView
from sitecast.functions.dates import calendar_features, date_array, is_in_date_range
from sitecast.operators.asof import asof_join
from sitecast.operators.joins import lookup_join
from sitecast.sources.tables import TableReader

LABEL = "fill_rate"


def build_label_spine(occupancy: DataFrame) -> DataFrame:
    """Return distinct (site, date, fill rate) rows. Duplicates are dropped, but a corrected day yields two labels."""
    return occupancy.select(
        "site_id", col("occupancy_date").alias(TIME_COLUMN), LABEL
    ).distinct()


def build_scoring_spine(sites: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return one row per site and date, including inactive sites."""
    return sites.select("site_id", explode(date_array(dates)).alias(TIME_COLUMN))


def join_features(
    spine: DataFrame,
    feature_set: FeatureSet,
    load_view: Callable[[FeatureView], DataFrame],
    *,
    bucketed: bool = False,
    by_day: bool = False,
) -> DataFrame:
    """Left join each view's features to the spine on site and date, preserving the spine's row count.

    The views, which have one row per key, are first merged into one wide table. The spine then needs only a single
    join, where AQE can split a skewed key; it would not do so in a chain of joins. Set ``bucketed`` for views that are
    identically bucketed by site to merge them without a shuffle. Unless the views are small enough to broadcast, the
    join sorts each partition by the join keys: site first by default, or date first with ``by_day``.
    """
    dataset = spine
    if feature_set.views:
        view_dfs = (
            load_view(view).select(*VIEW_KEY, *view.features)
            for view in feature_set.views
        )
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), view_dfs
        )
        if not bucketed:
            # Repartition first: a key's rows are in different tasks, so map-side aggregation would buffer every row
            # without combining any.
            unioned = unioned.repartition(*VIEW_KEY)
        feature_aggs = (
            F.max(feature).alias(feature)
            for view in feature_set.views
            for feature in view.features
        )
        join_keys = (TIME_COLUMN, "site_id") if by_day else VIEW_KEY
        dataset = lookup_join(
            spine, unioned.groupBy(*VIEW_KEY).agg(*feature_aggs), join_keys, "left"
        )
    if feature_set.adds_calendar:
        dataset = dataset.withColumns(calendar_features(col(TIME_COLUMN)))
    return dataset.select(*spine.columns, *feature_set.features)


def join_features_as_of(
    spine: DataFrame, view: FeatureView, view_df: DataFrame, *, strict: bool
) -> DataFrame:
    """As-of join a view's latest features on or before each spine date, adding the matched date as ``known_on``.

    If ``strict`` is True, only earlier dates match.
    """
    history = view_df.select(
        "site_id", col(TIME_COLUMN).alias("known_on"), *view.features
    )
    return asof_join(
        spine, history, ["site_id"], TIME_COLUMN, "known_on", strict=strict
    )


def build_dataset(
    spine: DataFrame,
    tables: TableReader,
    feature_set: FeatureSet,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Filter the spine to dates from ``first`` to ``last`` and join features computed from the current tables."""
    filtered_spine = spine.filter(is_in_date_range(TIME_COLUMN, first, last))
    resolved_feature_set = replace(
        feature_set, views=feature_set.computed_as or feature_set.views
    )
    return join_features(
        filtered_spine,
        resolved_feature_set,
        lambda view: view.compute(tables, first, last),
    )
