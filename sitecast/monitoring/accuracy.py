"""Forecast accuracy metrics.

Functions that take ``evaluated`` expect the output of :func:`outcomes.with_outcome`. Those
that take ``predictions`` rely on the actuals and errors stored in that table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    percentile_approx,
    unix_date,
)

from sitecast.functions import metrics
from sitecast.operators.aggregates import with_totals
from sitecast.settings import ALERT_THRESHOLD

DAY_AND_VERSION = ("prediction_date", "model_version")

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def error_metrics() -> list[Column]:
    """Return aggregate expressions for the evaluated row count, MAE, RMSE and mean error."""
    error = col("error")
    return [
        count("*").alias("predictions_evaluated"),
        metrics.mean_absolute_error(error).alias("mae"),
        metrics.root_mean_squared_error(error).alias("rmse"),
        avg(error).alias("mean_error"),
    ]


def alert_counts(threshold: float) -> list[Column]:
    """Return aggregate expressions counting forecasts above the threshold and the true positives among them."""
    is_alert = col("predicted_fill_rate") > threshold
    return [
        count_if(is_alert).alias("total_alerts"),
        count_if(is_alert & (col("fill_rate") > threshold)).alias("correct_alerts"),
    ]


def daily_evaluation(
    evaluated: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute error metrics, alert precision and an accuracy rating per day, across all model versions."""
    daily = evaluated.groupBy("prediction_date").agg(
        *error_metrics(), *alert_counts(threshold)
    )
    return daily.withColumns(
        {
            "alert_precision_pct": metrics.percent(
                col("correct_alerts"), col("total_alerts")
            ),
            "rating": metrics.accuracy_rating(col("mae")),
        }
    )


def errors_by_site(evaluated: DataFrame) -> DataFrame:
    """Compute error metrics per site, across all days and model versions."""
    error = col("error")
    return evaluated.groupBy("site_id").agg(
        count("*").alias("predictions_evaluated"),
        count_distinct("prediction_date").alias("days_evaluated"),
        metrics.mean_absolute_error(error).alias("mae"),
        metrics.root_mean_squared_error(error).alias("rmse"),
        F.max(F.abs(error)).alias("max_abs_error"),
    )


def trailing_ratings(evaluated: DataFrame) -> DataFrame:
    """Compute daily and trailing 7-day MAE per model version, with a rating based on the 7-day MAE."""
    daily = evaluated.groupBy(*DAY_AND_VERSION).agg(
        count("*").alias("predictions_evaluated"),
        F.sum(F.abs("error")).alias("total_error"),
    )
    window_7d = (
        Window.partitionBy("model_version")
        .orderBy(unix_date("prediction_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "model_version",
        "prediction_date",
        "predictions_evaluated",
        (col("total_error") / col("predictions_evaluated")).alias("mae"),
        (
            F.sum("total_error").over(window_7d)
            / F.sum("predictions_evaluated").over(window_7d)
        ).alias("mae_7d"),
    ).withColumn(
        "rating", metrics.accuracy_rating(metrics.round_for_comparison(col("mae_7d")))
    )


def stored_metrics(predictions: DataFrame) -> DataFrame:
    """Compute accuracy metrics per day and model version for predictions that have an actual."""
    error = col("prediction_error")
    return (
        predictions.filter(col("actual_fill_rate").isNotNull())
        .groupBy(*DAY_AND_VERSION)
        .agg(
            count("*").alias("total_predictions"),
            count("actual_fill_rate").alias("predictions_with_actuals"),
            avg(error).alias("mean_error"),
            metrics.mean_absolute_error(error).alias("mean_absolute_error"),
            metrics.root_mean_squared_error(error).alias("rmse"),
            F.min(error).alias("min_error"),
            F.max(error).alias("max_error"),
            count_if(error > 0).alias("over_predictions"),
            count_if(error < 0).alias("under_predictions"),
        )
    )


def summarise_metrics(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` rows of :func:`stored_metrics`, with unweighted averages over its full result."""
    daily = stored_metrics(predictions).select(
        *DAY_AND_VERSION,
        "predictions_with_actuals",
        col("mean_absolute_error").alias("mae"),
        "rmse",
    )
    overall = daily.agg(
        count_distinct("prediction_date").alias("total_days"),
        avg("mae").alias("avg_mae"),
        avg("rmse").alias("avg_rmse"),
    )
    return (
        with_totals(daily, overall)
        .orderBy(desc("prediction_date"), "model_version")
        .limit(limit)
    )


def error_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 absolute error per model version, using mergeable sketches."""
    abs_error = F.abs("prediction_error")
    quantiles = percentile_approx(abs_error, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        predictions.filter(
            col("actual_fill_rate").isNotNull() & col("prediction_error").isNotNull()
        )
        .groupBy("model_version")
        .agg(
            count("*").alias("row_count"),
            quantiles[0].alias("p50_abs_error"),
            quantiles[1].alias("p90_abs_error"),
            quantiles[2].alias("p99_abs_error"),
            F.max(abs_error).alias("max_abs_error"),
        )
    )
