"""Forecast statistics that do not require actuals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, stddev_samp

from sitecast.monitoring.alerts import is_high_risk
from sitecast.operators.periods import last_day_subquery
from sitecast.settings import ALERT_THRESHOLD


def run_statistics(
    predictions: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Count scored rows and high-risk forecasts per day and model version."""
    return predictions.groupBy("prediction_date", "model_version").agg(
        count("*").alias("sites_predicted"),
        count_if(is_high_risk(threshold)).alias("high_risk_count"),
    )


def latest_run(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        col("prediction_date") == last_day_subquery(predictions, "prediction_date")
    )


def daily_distribution(predictions: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of forecasts per day, across all model versions."""
    return predictions.groupBy("prediction_date").agg(
        count("*").alias("num_predictions"),
        avg("predicted_fill_rate").alias("avg_predicted"),
        stddev_samp("predicted_fill_rate").alias("std_predicted"),
    )
