"""Model training, evaluation and promotion jobs."""

import logging
from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from sitecast.catalogue.registry import Artifact, Registry, version_from_timestamp
from sitecast.datasets.assembly import build_label_spine
from sitecast.datasets.snapshots import run_snapshot, training_snapshots
from sitecast.errors import NoDataError
from sitecast.features.views import FORECAST, TIME_COLUMN, FeatureSet
from sitecast.functions.dates import is_in_date_range, utc_now
from sitecast.models import gate
from sitecast.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    BoostingParams,
    FillRateModel,
)
from sitecast.operators.periods import last_day
from sitecast.session import small_frame
from sitecast.settings import BASE, MODEL_NAME, Deployment, SplitDays
from sitecast.sources.schemas import MODEL
from sitecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAINING_REPORT_SCHEMA = (
    "split_name string, start_date date, end_date date, row_count bigint, mean_squared double, "
    "baseline_mean_squared double, decision string"
)


def train_and_promote(
    warehouse: Warehouse,
    *,
    split_days: SplitDays = BASE.split_days,
    max_test_mse: float = BASE.max_test_mse,
    dataset_version: str | None = None,
    deployment: Deployment = BASE.deployment,
    feature_set: FeatureSet = FORECAST,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    now: datetime | None = None,
) -> DataFrame:
    """Snapshot and split the labels, fit a model on the train split, and evaluate it against the quality gate.

    A passing model is saved with its metrics and lineage and promoted to default. A failing model is not
    saved; only an alert is recorded. Expired versions are cleaned up regardless of the outcome.
    ``dataset_version`` pins the dataset, and ``deployment.pins`` pins the feature views.

    Returns:
        One row per split that has labels, with its date range, model and baseline MSE, and the gate decision.

    Raises:
        NoDataError: The train split has no labels.
    """
    registry = Registry(warehouse)
    now = now or utc_now()
    try:
        snapshots = training_snapshots(
            warehouse,
            feature_set,
            split_days,
            version=dataset_version,
            deployment=deployment,
            now=now,
        )
        splits = {name: snapshots[name] for name in split_days.periods}
        train = splits["train"]
        model = FillRateModel.fit(train.rows, feature_set, boosting)
        results = _evaluate_splits(
            model, {name: split.rows for name, split in splits.items()}, max_test_mse
        )
        artifact = Artifact(MODEL, MODEL_NAME, version_from_timestamp(now))
        test_result = results.get("test")
        decision = test_result.decision if test_result else gate.ALERT
        if decision == gate.PROMOTE:
            model.save(
                registry,
                artifact,
                train,
                trained_on=train.bounds,
                metrics=to_metrics_dict(results),
            )
            registry.promote(artifact, now)
            log.info("Promoted %s", artifact)
        else:
            gate.record_failure(
                warehouse,
                artifact.version,
                test_result and test_result.mean_squared,
                max_test_mse,
            )
    finally:
        registry.expire(now)
    report = [
        (
            name,
            *split.bounds,
            row.row_count,
            row.mean_squared,
            row.baseline_mse,
            decision,
        )
        for name, split in splits.items()
        if (row := results.get(name))
    ]
    return small_frame(warehouse.spark, report, TRAINING_REPORT_SCHEMA)


def train_on_range(
    warehouse: Warehouse,
    start: date | None,
    end: date,
    *,
    version: str | None = None,
    promote: bool = False,
    deployment: Deployment = BASE.deployment,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    now: datetime | None = None,
) -> Artifact:
    """Fit and register a forecasting model on all labels in a date range, without a holdout set or quality gate.

    Use this to bootstrap a new network's first model or to rebuild a model as of a past date.

    Raises:
        NoDataError: The range has no labels.
    """
    registry = Registry(warehouse)
    now = now or utc_now()
    dataset = run_snapshot(
        warehouse,
        FORECAST,
        build_label_spine(warehouse.occupancy),
        start,
        end,
        deployment,
        now,
    )
    artifact = Artifact(MODEL, MODEL_NAME, version or version_from_timestamp(now))
    FillRateModel.fit(dataset.rows, FORECAST, boosting).save(
        registry, artifact, dataset, trained_on=(start, end)
    )
    if promote:
        registry.promote(artifact, now)
    else:
        registry.register([artifact], now)
    return artifact


def run_feature_set_experiment(
    warehouse: Warehouse,
    feature_set: FeatureSet,
    *,
    split_days: SplitDays = BASE.split_days,
    deployment: Deployment = BASE.deployment,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    now: datetime | None = None,
) -> DataFrame:
    """Fit an experimental model on the train split and save it under a name that scoring jobs never use.

    Returns:
        The scored test rows. Validation and test metrics are logged and saved with the model.

    Raises:
        NoDataError: The train split has no labels.
    """
    registry = Registry(warehouse)
    now = now or utc_now()
    latest_date = last_day(warehouse.occupancy, "occupancy_date")
    if latest_date is None:
        raise NoDataError("There is no occupancy to train on")
    bounds = {
        name: period.dates(latest_date) for name, period in split_days.periods.items()
    }
    labels_df = build_label_spine(warehouse.occupancy)
    dataset = run_snapshot(
        warehouse,
        feature_set,
        labels_df,
        bounds["train"][0],
        latest_date,
        deployment,
        now,
    )
    splits = {
        name: dataset.rows.filter(is_in_date_range(TIME_COLUMN, *days))
        for name, days in bounds.items()
    }
    model = FillRateModel.fit(splits.pop("train"), feature_set, boosting)
    metrics = to_metrics_dict(_evaluate_splits(model, splits, BASE.max_test_mse))
    log.info("Errors with the %s features: %s", feature_set.name, metrics)
    artifact = Artifact(MODEL, f"{feature_set.name}_trial", version_from_timestamp(now))
    model.save(registry, artifact, dataset, trained_on=bounds["train"], metrics=metrics)
    registry.register([artifact], now)
    return model.score(splits["test"])


def to_metrics_dict(results: Mapping[str, Row]) -> dict[str, dict]:
    """Convert per-split evaluation results to the metrics dictionary saved with a model."""
    return {
        name: {key: row[key] for key in ("mse", "rmse", "mae", "r2")}
        for name, row in results.items()
    }


def _evaluate_splits(
    model: FillRateModel, splits: Mapping[str, DataFrame], max_mse: float
) -> dict[str, Row]:
    split_dfs = (df.withColumn("split_name", lit(name)) for name, df in splits.items())
    metrics_df = model.measure(
        reduce(DataFrame.unionByName, split_dfs), by=["split_name"]
    )
    return {
        row.split_name: row
        for row in gate.with_gate_decision(metrics_df, max_mse).collect()
    }
