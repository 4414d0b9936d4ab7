"""Queries that join predictions to their actuals."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sitecast.errors import NoDataError
from sitecast.jobs import actuals
from sitecast.monitoring.accuracy import daily_evaluation
from sitecast.monitoring.outcomes import with_outcome
from sitecast.sources.schemas import PREDICTIONS
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import ScratchWarehouse

log = logging.getLogger(__name__)


def predictions_with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prediction that has an actual, with the final fill rate and the signed error."""
    tables = TableReader(spark, data_dir)
    return with_outcome(
        tables.predictions.select(*PREDICTIONS.key, "predicted_fill_rate"),
        tables.occupancy,
    )


def backfill_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving actuals and return the updated predictions table."""
    warehouse = ScratchWarehouse(spark, data_dir, [PREDICTIONS])
    for day, prediction_count, actual_count in sorted(
        actuals.backfill_actuals(warehouse).collect()
    ):
        log.info(
            "%s: %d of %d predictions have an actual",
            day,
            actual_count,
            prediction_count,
        )
    return warehouse.predictions.drop("prediction_timestamp")


def settle_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalise pending predictions and return alert outcomes. Closed days with no report count as zero occupancy."""
    return actuals.settle_closed_days(ScratchWarehouse(spark, data_dir, [PREDICTIONS]))


def overwrite_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all actuals after corrections and return the predictions whose actual changed."""
    return actuals.overwrite_actuals(ScratchWarehouse(spark, data_dir, [PREDICTIONS]))


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics, alert precision and a rating for the latest day that has actuals."""
    warehouse = ScratchWarehouse(spark, data_dir, [PREDICTIONS])
    try:
        return actuals.evaluate_day(warehouse)
    except NoDataError as exc:
        log.error("%s", exc)
        return daily_evaluation(
            with_outcome(warehouse.predictions, warehouse.occupancy)
        ).limit(0)
