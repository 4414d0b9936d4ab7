"""Queries for monitoring alerts, accuracy and drift."""

from pyspark.sql import DataFrame, SparkSession

from sitecast.catalogue.versions import champion_version
from sitecast.jobs import reporting
from sitecast.monitoring import (
    accuracy,
    alerts,
    comparison,
    drift,
    forecasts,
    serving_skew,
)
from sitecast.monitoring.outcomes import with_outcome
from sitecast.settings import ENVIRONMENTS
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import ScratchWarehouse


def open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk forecasts with no actuals yet and register them as the temp view ``open_alerts``."""
    tables = TableReader(spark, data_dir)
    return _as_view("open_alerts", alerts.open_alerts(tables.predictions, tables.sites))


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites forecast to be near capacity on the latest date that has any alerts."""
    tables = TableReader(spark, data_dir)
    return alerts.get_current_alerts(tables.predictions, tables.sites)


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most urgent current alerts with the total alert count."""
    tables = TableReader(spark, data_dir)
    return alerts.get_top_alerts(tables.predictions, tables.sites)


def error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites where a model version's forecast error over the last week exceeded the threshold."""
    return reporting.record_error_alerts(ScratchWarehouse(spark, data_dir)).drop(
        "week_ending"
    )


def alert_threshold_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per model version at each environment's alert threshold."""
    tables = TableReader(spark, data_dir)
    thresholds = (environment.alert_threshold for environment in ENVIRONMENTS.values())
    return alerts.evaluate_thresholds(
        tables.predictions, tables.occupancy, tables.ingest_log, thresholds
    )


def scoring_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored sites and high-risk forecasts per model version for the latest scoring date."""
    return forecasts.run_statistics(
        forecasts.latest_run(TableReader(spark, data_dir).predictions)
    )


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of each day's forecasts."""
    return forecasts.daily_distribution(TableReader(spark, data_dir).predictions)


def inference_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy per model version and register it as the temp view ``inference_metrics``."""
    return _as_view(
        "inference_metrics",
        accuracy.stored_metrics(TableReader(spark, data_dir).predictions),
    )


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 latest daily metric rows, with averages over all evaluated days."""
    return accuracy.summarise_metrics(TableReader(spark, data_dir).predictions)


def site_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast errors per site to show where the models underperform."""
    return reporting.store_site_errors(ScratchWarehouse(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of absolute error per model version, which averages do not show."""
    return accuracy.error_quantiles(TableReader(spark, data_dir).predictions)


def retraining_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each model version daily on its trailing 7-day error to show when retraining became due."""
    tables = TableReader(spark, data_dir)
    return accuracy.trailing_ratings(with_outcome(tables.predictions, tables.occupancy))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared for each stored model version on the validation and test periods."""
    tables = TableReader(spark, data_dir)
    return comparison.held_out_metrics(tables.predictions, tables.occupancy)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scored model version's test MSE against the base and production promotion thresholds."""
    mse_thresholds = {
        name: ENVIRONMENTS[name].max_test_mse for name in ("base", "prod")
    }
    return reporting.gate_stored_versions(
        ScratchWarehouse(spark, data_dir), mse_thresholds
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each challenger model version with the champion, using only the sites and dates both scored."""
    tables = TableReader(spark, data_dir)
    champion = champion_version(tables.artifact_versions)
    return comparison.compare_with_champion(
        tables.predictions, tables.occupancy, champion
    )


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version with a baseline that predicts the previous week's average, per site type."""
    tables = TableReader(spark, data_dir)
    return comparison.compare_with_weekly_baseline(
        tables.predictions, tables.occupancy, tables.sites
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in feature distributions between the training period and the most recent days."""
    tables = TableReader(spark, data_dir)
    return drift.feature_drift(tables.occupancy, tables.parcels, tables.sites)


def concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in the relationship between the previous week's and the current day's fill rate, per site type."""
    tables = TableReader(spark, data_dir)
    return drift.concept_drift(tables.occupancy, tables.sites)


def approx_fill_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly fill rate quantiles per site type."""
    tables = TableReader(spark, data_dir)
    return drift.weekly_fill_rate_quantiles(tables.occupancy, tables.sites)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest fill rate known at prediction time with the corrected value used in training."""
    tables = TableReader(spark, data_dir)
    return serving_skew.compare_known_with_final(tables.predictions, tables.occupancy)


def _as_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
