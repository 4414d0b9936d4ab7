"""Hyperparameter tuning and model selection by validation error."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sitecast.catalogue.registry import Artifact, Registry, version_from_timestamp
from sitecast.datasets.assembly import LABEL
from sitecast.datasets.snapshots import training_snapshots
from sitecast.errors import NoDataError
from sitecast.features.views import FORECAST, VIEW_KEY, FeatureSet
from sitecast.functions import metrics
from sitecast.functions.dates import utc_now
from sitecast.jobs.training import to_metrics_dict
from sitecast.models import gate
from sitecast.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    LOSSES,
    SCORE,
    BoostingParams,
    FillRateModel,
    max_concurrent_fits,
)
from sitecast.session import checkpoint, run_in_parallel, small_frame
from sitecast.settings import BASE, MODEL_NAME, Deployment, SplitDays
from sitecast.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    MODEL,
    STRING,
    TableSpec,
    columns,
)
from sitecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_TRIALS = TableSpec(
    "model_trials",
    columns(
        run_version=STRING,
        candidate=BIGINT,
        dataset_version=STRING,
        trees=BIGINT,
        max_depth=BIGINT,
        learning_rate=DOUBLE,
        min_rows_per_leaf=BIGINT,
        seed=BIGINT,
        loss=STRING,
        val_mean_squared=DOUBLE,
        is_selected=BOOLEAN,
    ),
    key=("run_version", "candidate"),
    partition_by=("run_version",),
)

LEARNING_RATES = (0.75, 0.05)
_HOLDOUT_SPLITS = ("validation", "test")


class ModelSelectionResult(NamedTuple):
    """The result of a hyperparameter search.

    Attributes:
        trials: The stored hyperparameters and validation error for each ``candidate``, indexed from 0.
        scores: Each candidate's predictions for every labeled row in the validation and test splits.
        model: The registered best model, or None if it failed the quality gate.
    """

    trials: DataFrame
    scores: DataFrame
    model: Artifact | None


def build_parameter_grid(
    losses: Sequence[str] = LOSSES,
    rates: Sequence[float] = LEARNING_RATES,
    base_params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> list[BoostingParams]:
    """Return parameters for every combination of loss and learning rate, in input order."""
    return [
        replace(base_params, loss=loss, learning_rate=rate)
        for loss in losses
        for rate in rates
    ]


def select_model(
    warehouse: Warehouse,
    candidates: Sequence[BoostingParams],
    *,
    split_days: SplitDays = BASE.split_days,
    max_test_mse: float = BASE.max_test_mse,
    promote: bool = False,
    dataset_version: str | None = None,
    deployment: Deployment = BASE.deployment,
    feature_set: FeatureSet = FORECAST,
    now: datetime | None = None,
) -> ModelSelectionResult:
    """Fit all candidates on the same stored train split and select the one with the lowest validation MSE.

    Ties go to the earlier candidate. The test split is used only for the quality gate, not for selection.
    If the best model passes, it is registered with its hyperparameters and metrics, and ``promote`` makes it the
    default. If it fails, an alert is recorded. In both cases, all candidates are recorded in ``model_trials``.

    Raises:
        NoDataError: The train or the validation split has no labels.
    """
    if not candidates:
        raise ValueError("There must be at least one candidate")
    registry = Registry(warehouse)
    now = now or utc_now()
    spark = warehouse.spark
    splits = training_snapshots(
        warehouse,
        feature_set,
        split_days,
        version=dataset_version,
        deployment=deployment,
        now=now,
    )
    if splits["validation"].rows.isEmpty():
        raise NoDataError("There are no validation labels to choose by")
    train = splits["train"]
    train_df = _order_deterministically(train.rows)
    parallelism = max_concurrent_fits(spark, train.rows.count(), candidates)
    models = run_in_parallel(
        spark,
        lambda params: FillRateModel.fit(train_df, feature_set, params),
        candidates,
        parallelism,
    )

    holdout_df = reduce(
        DataFrame.union,
        (
            splits[name].rows.withColumn("split_name", lit(name))
            for name in _HOLDOUT_SPLITS
        ),
    )
    scored_dfs = (
        model.score(holdout_df).select(
            lit(index).alias("candidate"), "split_name", *VIEW_KEY, LABEL, SCORE
        )
        for index, model in enumerate(models)
    )
    scores_df = checkpoint(reduce(DataFrame.union, scored_dfs))
    metrics_df = scores_df.groupBy("candidate", "split_name").agg(
        *metrics.regression_metric_columns(col(SCORE) - col(LABEL), col(LABEL))
    )
    results = {
        (row.candidate, row.split_name): row
        for row in gate.with_gate_decision(metrics_df, max_test_mse).collect()
    }
    validation_errors = [
        results[index, "validation"].mse for index in range(len(candidates))
    ]
    best_index = validation_errors.index(min(validation_errors))

    artifact = Artifact(MODEL, MODEL_NAME, version_from_timestamp(now))
    trial_rows = [
        (
            artifact.version,
            index,
            train.artifact.version,
            *asdict(params).values(),
            error,
            index == best_index,
        )
        for index, (params, error) in enumerate(
            zip(candidates, validation_errors, strict=True)
        )
    ]
    warehouse.table(MODEL_TRIALS).put(
        small_frame(spark, trial_rows, MODEL_TRIALS.schema)
    )
    trials_df = (
        warehouse.table(MODEL_TRIALS)
        .read()
        .filter(col("run_version") == artifact.version)
    )

    test_result = results.get((best_index, "test"))
    if not test_result or test_result.decision != gate.PROMOTE:
        gate.record_failure(
            warehouse,
            artifact.version,
            test_result and test_result.mean_squared,
            max_test_mse,
        )
        return ModelSelectionResult(trials_df, scores_df, None)
    best_metrics = to_metrics_dict(
        {name: results[best_index, name] for name in _HOLDOUT_SPLITS}
    )
    models[best_index].save(
        registry, artifact, train, trained_on=train.bounds, metrics=best_metrics
    )
    if promote:
        registry.promote(artifact, now)
    else:
        registry.register([artifact], now)
    log.info("Chose %s and saved it as %s", candidates[best_index], artifact)
    return ModelSelectionResult(trials_df, scores_df, artifact)


def _order_deterministically(df: DataFrame) -> DataFrame:
    """Repartition and sort so training is independent of file layout, as MLlib samples split thresholds by position."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint(
        df.repartition(num_partitions, *VIEW_KEY, LABEL).sortWithinPartitions(
            *VIEW_KEY, LABEL
        )
    )
