"""Queries for model training and scoring."""

import logging
from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitecast.datasets.assembly import LABEL
from sitecast.errors import NoDataError
from sitecast.features.views import GEOSPATIAL, SAME_DAY, VIEW_KEY
from sitecast.jobs import drift_retraining, rollout, scoring, selection, training
from sitecast.models.boosting import SCORE
from sitecast.operators.periods import last_day
from sitecast.session import small_frame
from sitecast.settings import BASE, Deployment
from sitecast.sources.schemas import PREDICTIONS, STAGED_SCORES
from sitecast.sources.warehouse import ScratchWarehouse

log = logging.getLogger(__name__)

_WIDER_RADIUS_DEPLOYMENT = Deployment(
    {GEOSPATIAL.name: "1.1"}, parameters={GEOSPATIAL.name: {"metres": 2000.0}}
)
_ROLL_OUT_REPORT_SCHEMA = (
    "model_version string, site_id bigint, prediction_date date, geospatial_version string, fill_rate_7d_avg double, "
    f"daily_parcel_demand bigint, num_nearby_competing_sites bigint, {SCORE} double"
)
_SELECTION_REPORT_SCHEMA = (
    f"loss string, learning_rate double, split_name string, site_id bigint, feature_date date, {LABEL} double, "
    f"{SCORE} double, val_mean_squared double, is_selected boolean"
)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the 20 same-day features and score the test set. This is not a forecast."""
    try:
        return training.run_feature_set_experiment(
            ScratchWarehouse(spark, data_dir), SAME_DAY
        ).select(*VIEW_KEY, LABEL, SCORE)
    except NoDataError as exc:
        log.error("%s", exc)
        return small_frame(
            spark,
            [],
            f"site_id bigint, feature_date date, {LABEL} double, {SCORE} double",
        )


def train_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forecasting model on a data snapshot, apply the quality gate and report the error on each split."""
    try:
        return training.train_and_promote(ScratchWarehouse(spark, data_dir))
    except NoDataError as exc:
        log.error("%s", exc)
        return small_frame(spark, [], training.TRAINING_REPORT_SCHEMA)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search two losses and two learning rates, select on the validation set and return all holdout scores."""
    empty_report_df = small_frame(spark, [], _SELECTION_REPORT_SCHEMA)
    try:
        result = selection.select_model(
            ScratchWarehouse(spark, data_dir), selection.build_parameter_grid()
        )
    except NoDataError as exc:
        log.error("%s", exc)
        return empty_report_df
    return result.scores.join(result.trials, "candidate").select(
        empty_report_df.columns
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the training period, then score all sites for the test period and the next day."""
    warehouse = ScratchWarehouse(spark, data_dir)
    predictions_df = scoring.empty_scoring_report(warehouse)
    if latest_date := last_day(warehouse.occupancy, "occupancy_date"):
        periods = BASE.split_days.periods
        with suppress(NoDataError):
            model = training.train_on_range(
                warehouse, *periods["train"].dates(latest_date)
            )
            test_start, _ = periods["test"].dates(latest_date)
            predictions_df = scoring.score_range(
                warehouse,
                test_start,
                latest_date + timedelta(1),
                model_version=model.version,
            ).records
    return predictions_df.select("site_id", "prediction_date", SCORE, "model_version")


def score_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and promote a model on all data before the earliest pending date, then run the daily scoring job."""
    warehouse = ScratchWarehouse(spark, data_dir, [PREDICTIONS])
    predictions_df = scoring.empty_scoring_report(warehouse)
    if pending_dates := scoring.pending_days(warehouse):
        with suppress(NoDataError):
            training.train_on_range(
                warehouse, None, pending_dates[0] - timedelta(1), promote=True
            )
            predictions_df = scoring.score_pending(warehouse)
    return predictions_df.drop("prediction_timestamp")


def score_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for all unscored dates using the last known fill rate."""
    predictions_df = scoring.score_backlog(
        ScratchWarehouse(spark, data_dir, [PREDICTIONS])
    )
    return predictions_df.select(
        "site_id", "prediction_date", SCORE, "model_version", "is_alert"
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged model output as prediction records, deduplicated by site, date and model version."""
    warehouse = ScratchWarehouse(spark, data_dir, [PREDICTIONS])
    return scoring.write_predictions(
        warehouse, warehouse.source.read_undeclared(STAGED_SCORES)
    )


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each logged day, retrain when error or drift exceeds a threshold, and switch to each promoted model."""
    return drift_retraining.retrain_on_drift(ScratchWarehouse(spark, data_dir))


def roll_out_feature_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a 2 km geospatial feature view alongside the 1 km version and score with a model trained on each."""
    empty_report_df = small_frame(spark, [], _ROLL_OUT_REPORT_SCHEMA)
    deployments = {"current": Deployment(), "candidate": _WIDER_RADIUS_DEPLOYMENT}
    try:
        scored_df = rollout.roll_out(ScratchWarehouse(spark, data_dir), deployments)
    except NoDataError as exc:
        log.error("%s", exc)
        return empty_report_df
    return scored_df.withColumn(
        "geospatial_version", col("view_versions")[GEOSPATIAL.name]
    ).select(*empty_report_df.columns)
