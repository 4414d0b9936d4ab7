"""Helpers for joining predictions to their actual outcomes."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, least, when

from sitecast.functions.dates import is_in_dates
from sitecast.operators.aggregates import greatest_per_key
from sitecast.operators.joins import lookup_join
from sitecast.operators.periods import last_day, last_day_subquery
from sitecast.sources.schemas import OCCUPANCY

SITE_DAY = ("site_id", "prediction_date")


def filter_to_prediction_period(
    occupancy: DataFrame, predictions: DataFrame, days_before: int = 0
) -> DataFrame:
    """Keep reports on or after the first prediction date minus ``days_before``.

    This avoids reading and shuffling the much longer full history.
    """
    start_date = predictions.agg(
        date_sub(F.min("prediction_date"), days_before)
    ).scalar()
    return occupancy.filter(col("occupancy_date") >= start_date)


def with_outcome(
    predictions: DataFrame,
    occupancy: DataFrame,
    how: str = "inner",
    closed_days: Collection[date] = (),
) -> DataFrame:
    """Add the latest reported ``fill_rate`` for each prediction's site and day, and ``error`` (predicted - actual).

    Stored actuals are ignored. A site without deliveries sends no report, so its prediction has no outcome;
    ``how="left"`` keeps it with nulls. On ``closed_days`` no more reports are expected, so missing outcomes become 0.
    """
    if closed_days:
        filled = fill_closed_day_outcomes(
            with_outcome(predictions, occupancy, "left"), closed_days
        )
        return filled if how == "left" else filled.filter(col("fill_rate").isNotNull())
    reports = filter_to_prediction_period(occupancy, predictions)
    outcomes = greatest_per_key(
        reports, OCCUPANCY.key, ["created_at", "fill_rate"]
    ).select("site_id", col("occupancy_date").alias("prediction_date"), "fill_rate")
    return lookup_join(predictions, outcomes, SITE_DAY, how).select(
        *predictions.columns,
        "fill_rate",
        (col("predicted_fill_rate") - col("fill_rate")).alias("error")
    )


def fill_closed_day_outcomes(
    outcomes: DataFrame, closed_days: Collection[date]
) -> DataFrame:
    """Replace null fill rates on ``closed_days`` with 0 in :func:`with_outcome` output, and recompute ``error``."""
    fill_rate = coalesce(
        "fill_rate", when(is_in_dates("prediction_date", closed_days), 0.0)
    )
    return outcomes.withColumns(
        {"fill_rate": fill_rate, "error": col("predicted_fill_rate") - fill_rate}
    )


def find_evaluable_site_days(predictions: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Return the site-day pairs that have both a prediction and a report. Only the join key columns are read."""
    reported = (
        filter_to_prediction_period(occupancy, predictions)
        .select(*OCCUPANCY.key)
        .toDF(*SITE_DAY)
        .distinct()
    )
    return (
        predictions.select(*SITE_DAY)
        .distinct()
        .join(reported, list(SITE_DAY), "left_semi")
    )


def latest_evaluable_day(predictions: DataFrame, occupancy: DataFrame) -> date | None:
    """Return the latest day on which any prediction has an outcome.

    This is almost always the earlier of the two tables' max dates, so that day is tried before joining the full history.
    """
    max_dates = last_day_subquery(predictions, "prediction_date"), last_day_subquery(
        occupancy, "occupancy_date"
    )
    candidates = find_evaluable_site_days(
        predictions.filter(col("prediction_date") == least(*max_dates)), occupancy
    )
    return last_day(candidates, "prediction_date") or last_day(
        find_evaluable_site_days(predictions, occupancy), "prediction_date"
    )
