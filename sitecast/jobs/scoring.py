"""Batch scoring jobs that generate forecasts and write them to the predictions table."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from sitecast.catalogue.registry import Artifact, Registry
from sitecast.datasets.snapshots import Snapshot, scoring_snapshot
from sitecast.errors import SchemaError, VersionError
from sitecast.features.views import FEATURE_SETS, TIME_COLUMN
from sitecast.functions.dates import date_range, timestamp_literal, utc_now
from sitecast.models.boosting import SCORE, FillRateModel
from sitecast.models.last_value import LAST_VALUE, forecast_last_value
from sitecast.models.signature import check_inputs
from sitecast.monitoring.alerts import is_high_risk
from sitecast.monitoring.forecasts import run_statistics
from sitecast.monitoring.ingest import find_unscored_days
from sitecast.operators.aggregates import greatest_per_key
from sitecast.operators.periods import distinct_days
from sitecast.session import checkpoint
from sitecast.settings import ALERT_THRESHOLD, BASE, MODEL_NAME, Deployment
from sitecast.sources.schemas import MODEL, PREDICTIONS
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ScoringRun(NamedTuple):
    """A model version's stored predictions for the scored dates, with ``is_alert``, and its input feature snapshot."""

    records: DataFrame
    snapshot: Snapshot


def pending_days(tables: TableReader) -> list[date]:
    """Return the dates that still need scoring, in ascending order."""
    return distinct_days(
        find_unscored_days(tables.ingest_log, tables.predictions), "batch_date"
    )


def score_pending(
    warehouse: Warehouse,
    day: date | None = None,
    *,
    threshold: float = ALERT_THRESHOLD,
    model_version: str | None = None,
    fallback: bool = True,
    deployment: Deployment = BASE.deployment,
    view_pins: Mapping[str, str] | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Score every site for ``day``, defaulting to the earliest pending date. No-op if there is no date to score.

    Uses the pinned model version, then the promoted one, then the latest if ``fallback`` is enabled. Features come
    from the view versions used in training unless ``view_pins`` overrides them. They are saved as a snapshot
    so the forecast stays reproducible after late-arriving data changes history.

    Returns:
        The stored predictions for that date and model version, with ``is_alert``.

    Raises:
        InputsChangedError: The views no longer match the model's training inputs. Nothing is written.
    """
    day = day or next(iter(pending_days(warehouse)), None)
    if day is None:
        log.info("No day is waiting for predictions")
        return empty_scoring_report(warehouse)
    model = _resolve_model(warehouse, model_version, fallback)
    pinned = pin_training_view_versions(warehouse, model, deployment, view_pins)
    return _run_scoring(warehouse, model, day, None, pinned, threshold, now).records


def score_range(
    warehouse: Warehouse,
    start: date,
    end: date,
    *,
    threshold: float = ALERT_THRESHOLD,
    model_version: str | None = None,
    deployment: Deployment = BASE.deployment,
    view_pins: Mapping[str, str] | None = None,
    now: datetime | None = None,
) -> ScoringRun:
    """Score every site over a date range with one saved model version. See :func:`score_pending` for details."""
    model = _resolve_model(warehouse, model_version, fallback=True)
    return _run_scoring(
        warehouse,
        model,
        start,
        end,
        pin_training_view_versions(warehouse, model, deployment, view_pins),
        threshold,
        now,
    )


def pin_training_view_versions(
    warehouse: Warehouse,
    model: Artifact,
    deployment: Deployment,
    view_pins: Mapping[str, str] | None = None,
) -> Deployment:
    """Return the deployment pinned to the model's training view versions, with ``view_pins`` as overrides.

    Raises:
        InputsChangedError: The pinned versions no longer match the model's training inputs.
    """
    pins = {**Registry(warehouse).require(model)["views"], **(view_pins or {})}
    check_inputs(warehouse, model, pins)
    return replace(deployment, pins=pins)


def score_backlog(
    warehouse: Warehouse,
    *,
    threshold: float = ALERT_THRESHOLD,
    now: datetime | None = None,
) -> DataFrame:
    """Backfill all pending dates with the last known fill rate and return the new predictions."""
    days = pending_days(warehouse)
    if days:
        forecasts_df = forecast_last_value(warehouse.occupancy, warehouse.sites, days)
        store_forecasts(
            warehouse, forecasts_df, days, lit(LAST_VALUE), now or utc_now()
        )
    return _build_scoring_report(warehouse, days, LAST_VALUE, threshold)


def write_predictions(
    warehouse: Warehouse, scores_df: DataFrame, score_column: str = "output_score"
) -> DataFrame:
    """Append raw model output to the predictions table and return the inserted records.

    ``scores_df`` must have ``site_id``, ``prediction_date``, ``model_version``, ``scored_at`` and the score. Null
    scores are dropped, retries are deduplicated to the latest record per key, and existing keys are left unchanged.
    """
    if score_column not in scores_df.columns:
        raise SchemaError(
            f"The scores have no column {score_column}, only {', '.join(scores_df.columns)}"
        )
    latest_df = greatest_per_key(
        scores_df.dropna(subset=[score_column]),
        PREDICTIONS.key,
        ["scored_at", score_column],
    )
    records_df = to_prediction_records(
        latest_df.withColumn(SCORE, col(score_column)), col("scored_at")
    )
    table = warehouse.table(PREDICTIONS)
    days = distinct_days(scores_df, "prediction_date")
    new_df = checkpoint(_exclude_existing_records(records_df, table.read_days(days)))
    table.append(new_df)
    return (
        table.read_days(days)
        .join(new_df, list(PREDICTIONS.key), "left_semi")
        .select(*PREDICTIONS.columns)
    )


def store_forecasts(
    warehouse: Warehouse,
    scored_df: DataFrame,
    days: Collection[date],
    version: Column,
    now: datetime,
) -> None:
    """Atomically add scored feature rows to the predictions table, so no date is left partially scored."""
    scores_df = scored_df.withColumns(
        {"prediction_date": col(TIME_COLUMN), "model_version": version}
    )
    table = warehouse.table(PREDICTIONS)
    existing_df = table.read_days(days)
    table.rewrite(
        existing_df.unionByName(
            _exclude_existing_records(
                to_prediction_records(scores_df, timestamp_literal(now)), existing_df
            )
        )
    )


def to_prediction_records(scores_df: DataFrame, scored_at: Column) -> DataFrame:
    """Convert scores to the predictions schema, adding an ID, a timestamp and null outcome columns."""
    # XOR in the unhashed site ID so IDs cannot collide within a date and version, regardless of the number of sites.
    prediction_id = xxhash64("prediction_date", "model_version").bitwiseXOR(
        col("site_id")
    )
    new_columns = {
        "prediction_id": prediction_id,
        "prediction_timestamp": scored_at,
        "actual_fill_rate": lit(None).cast("double"),
        "prediction_error": lit(None).cast("double"),
    }
    return scores_df.withColumns(new_columns).select(*PREDICTIONS.columns)


def empty_scoring_report(warehouse: Warehouse) -> DataFrame:
    """Return an empty DataFrame with the scoring report schema."""
    return (
        warehouse.table(PREDICTIONS)
        .read_days([])
        .withColumn("is_alert", is_high_risk())
    )


def _exclude_existing_records(
    records_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    return records_df.join(
        existing_df.select(*PREDICTIONS.key).distinct(),
        list(PREDICTIONS.key),
        "left_anti",
    )


def _resolve_model(
    warehouse: Warehouse, pinned_version: str | None, fallback: bool
) -> Artifact:
    artifact = Registry(warehouse).resolve(
        MODEL, MODEL_NAME, pinned_version, fallback=fallback
    )
    if artifact is None:
        raise VersionError(f"Model {MODEL_NAME} has no version yet; train one first")
    return artifact


def _run_scoring(
    warehouse: Warehouse,
    artifact: Artifact,
    day: date,
    end: date | None,
    deployment: Deployment,
    threshold: float,
    now: datetime | None,
) -> ScoringRun:
    model = FillRateModel.load(Registry(warehouse), artifact)
    now = now or utc_now()
    feature_set = FEATURE_SETS[model.feature_set_name]
    snapshot = scoring_snapshot(
        warehouse, feature_set, day, end, deployment=deployment, now=now
    )
    days = date_range(*snapshot.bounds)
    store_forecasts(
        warehouse, model.score(snapshot.rows), days, lit(artifact.version), now
    )
    return ScoringRun(
        _build_scoring_report(warehouse, days, artifact.version, threshold), snapshot
    )


def _build_scoring_report(
    warehouse: Warehouse, days: Collection[date], version: str, threshold: float
) -> DataFrame:
    records_df = (
        warehouse.table(PREDICTIONS)
        .read_days(days)
        .filter(col("model_version") == version)
    )
    for day, _, site_count, alert_count in sorted(
        run_statistics(records_df, threshold).collect()
    ):
        log.info(
            "%s: version %s scored %d sites and raised %d alerts",
            day,
            version,
            site_count,
            alert_count,
        )
    return records_df.withColumn("is_alert", is_high_risk(threshold))
