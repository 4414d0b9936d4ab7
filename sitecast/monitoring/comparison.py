"""Evaluation of stored model versions on held-out periods, against the champion, and against a baseline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    unix_date,
    when,
)

from sitecast.functions import metrics
from sitecast.models.gate import gate_decision, round_mse
from sitecast.monitoring.outcomes import (
    SITE_DAY,
    filter_to_prediction_period,
    with_outcome,
)
from sitecast.network.occupancy import settled_occupancy
from sitecast.operators.aggregates import greatest_per_key
from sitecast.operators.periods import explode_by_period, last_day_subquery
from sitecast.settings import BASE, SplitDays
from sitecast.sources.schemas import PREDICTIONS

# Absolute errors within _TIE_TOLERANCE count as a tie. Baseline errors below _NEGLIGIBLE_ERROR are not used as divisors.
_TIE_TOLERANCE = 1e-9
_NEGLIGIBLE_ERROR = 1e-12


def held_out_metrics(
    predictions: DataFrame,
    occupancy: DataFrame,
    split_days: SplitDays = BASE.split_days,
) -> DataFrame:
    """Compute MSE, MAE and explained variance per model version on the validation and test periods."""
    held_out = {
        name: period for name, period in split_days.periods.items() if name != "train"
    }
    end_date = last_day_subquery(occupancy, "occupancy_date")
    by_split = explode_by_period(
        with_outcome(predictions, occupancy),
        "prediction_date",
        end_date,
        held_out,
        "split_name",
    )
    metric_cols = metrics.regression_metric_columns(col("error"), col("fill_rate"))
    return by_split.groupBy("model_version", "split_name").agg(*metric_cols)


def gate_decisions(
    predictions: DataFrame, occupancy: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return the gate decision for each model version's test MSE under each environment's threshold."""

    def mse_for_split(split_name: str) -> Column:
        return round_mse(F.max(when(col("split_name") == split_name, col("mse"))))

    threshold_map = create_map(
        *(lit(value) for pair in thresholds.items() for value in pair)
    )
    return (
        held_out_metrics(predictions, occupancy)
        .groupBy("model_version")
        .agg(
            mse_for_split("validation").alias("val_mean_squared"),
            mse_for_split("test").alias("test_mean_squared"),
        )
        .filter(col("test_mean_squared").isNotNull())
        .select(
            "model_version",
            explode(threshold_map).alias("environment", "threshold"),
            "val_mean_squared",
            "test_mean_squared",
        )
        .withColumn(
            "decision", gate_decision(col("test_mean_squared"), col("threshold"))
        )
    )


def compare_with_champion(
    predictions: DataFrame, occupancy: DataFrame, champion: Column
) -> DataFrame:
    """Compare each challenger version with ``champion`` on only the sites and days that both scored.

    If a version scored a site and day more than once, its latest score is used.
    """
    latest_scores = greatest_per_key(
        predictions, PREDICTIONS.key, ["prediction_timestamp", "predicted_fill_rate"]
    )
    evaluated = with_outcome(latest_scores, occupancy).withColumn(
        "champion_version", champion
    )
    is_champion = col("model_version") == col("champion_version")
    abs_error = F.abs("error")
    champion_error = col("champion_error")
    # After deduplication, each site-day window partition holds at most one row per model version.
    paired = evaluated.withColumn(
        "champion_error",
        F.max(when(is_champion, abs_error)).over(Window.partitionBy(*SITE_DAY)),
    ).filter(~is_champion & champion_error.isNotNull())
    return paired.groupBy(
        col("model_version").alias("challenger_version"), "champion_version"
    ).agg(
        count("*").alias("case_count"),
        avg(champion_error).alias("champion_mae"),
        avg(abs_error).alias("challenger_mae"),
        count_if(champion_error - abs_error > _TIE_TOLERANCE).alias("challenger_wins"),
        count_if(abs_error - champion_error > _TIE_TOLERANCE).alias("champion_wins"),
    )


def compare_with_weekly_baseline(
    predictions: DataFrame, occupancy: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compare each version's MAE per site type with a baseline: the site's average over the previous 7 days.

    A ``mae_ratio`` below 1 means that the model outperforms the baseline.
    """
    prior_week_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("occupancy_date"))
        .rangeBetween(-7, -1)
    )
    daily = settled_occupancy(
        filter_to_prediction_period(occupancy, predictions, days_before=7)
    ).select(
        "site_id",
        col("occupancy_date").alias("prediction_date"),
        "fill_rate",
        avg("fill_rate").over(prior_week_window).alias("baseline"),
    )
    baselines = daily.filter(col("baseline").isNotNull()).join(
        sites.select("site_id", "site_type"), "site_id"
    )
    model_mae = metrics.mean_absolute_error(
        col("predicted_fill_rate") - col("fill_rate")
    )
    baseline_mae = metrics.mean_absolute_error(col("baseline") - col("fill_rate"))
    return (
        predictions.join(baselines, list(SITE_DAY))
        .groupBy("model_version", "site_type")
        .agg(
            count("*").alias("case_count"),
            model_mae.alias("model_mae"),
            baseline_mae.alias("baseline_mae"),
            when(baseline_mae >= _NEGLIGIBLE_ERROR, model_mae / baseline_mae).alias(
                "mae_ratio"
            ),
        )
    )
