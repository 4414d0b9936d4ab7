"""Naive fallback forecast that carries each site's last fill rate forward. Requires no training."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sitecast.datasets.assembly import build_scoring_spine
from sitecast.features.views import TIME_COLUMN, VIEW_KEY
from sitecast.functions.dates import date_literal
from sitecast.functions.metrics import clip_to_unit
from sitecast.models.boosting import SCORE
from sitecast.operators.aggregates import greatest_per_key
from sitecast.operators.asof import carry_forward

LAST_VALUE = "last_value"
"""The model version under which these forecasts are stored."""


def forecast_last_value(
    occupancy: DataFrame, sites: DataFrame, days: Collection[date]
) -> DataFrame:
    """Return the latest prior fill rate for each site and day, clipped to [0, 1], or 0 if there is none."""
    day = col("occupancy_date")
    # Reduce all history before the first day to one report per site ahead of the shuffle.
    history = occupancy.filter(day < date_literal(max(days))).withColumn(
        "recent_day", when(day >= date_literal(min(days)), day)
    )
    reports = greatest_per_key(
        history,
        ["site_id", "recent_day"],
        ["occupancy_date", "created_at", "fill_rate"],
    )
    latest = carry_forward(
        build_scoring_spine(sites, days),
        reports.drop("recent_day"),
        ["site_id"],
        TIME_COLUMN,
        "occupancy_date",
        strict=True,
    )
    return latest.select(*VIEW_KEY, clip_to_unit(col("fill_rate")).alias(SCORE))
