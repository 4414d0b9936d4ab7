"""Daily scoring job that monitors error and drift and retrains the model when either breaches its threshold."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sitecast.catalogue.registry import Artifact, Registry
from sitecast.datasets.assembly import LABEL, build_scoring_spine
from sitecast.datasets.snapshots import run_snapshot
from sitecast.errors import NoDataError, VersionError
from sitecast.features.views import FORECAST, TIME_COLUMN, VIEW_KEY
from sitecast.functions.dates import date_range, is_in_date_range, is_in_dates, utc_now
from sitecast.functions.metrics import GOOD_MAE
from sitecast.jobs.scoring import pin_training_view_versions, store_forecasts
from sitecast.models import gate
from sitecast.models.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    SCORE,
    BoostingParams,
    FillRateModel,
)
from sitecast.monitoring.drift import DRIFT_THRESHOLD
from sitecast.monitoring.health import DRIFT_MEASURES, daily_health, drift_reference
from sitecast.monitoring.ingest import logged_days
from sitecast.network.occupancy import settled_occupancy
from sitecast.operators.periods import distinct_days
from sitecast.session import small_frame
from sitecast.settings import BASE, MODEL_NAME, Deployment
from sitecast.sources import schemas
from sitecast.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    MODEL,
    MORNING,
    OCCUPANCY,
    PREDICTIONS,
    STRING,
)
from sitecast.sources.warehouse import Warehouse

MODEL_HEALTH = schemas.daily_table(
    "model_health",
    schemas.columns(
        prediction_date=DATE,
        model_version=STRING,
        sites_scored=BIGINT,
        predictions_evaluated=BIGINT,
        mae=DOUBLE,
        trailing_mae=DOUBLE,
        fill_rate_psi=DOUBLE,
        demand_psi=DOUBLE,
        retrain_reason=STRING,
        champion_mse=DOUBLE,
        challenger_mse=DOUBLE,
        decision=STRING,
        history_id=STRING,
    ),
    key=("prediction_date",),
    date_column="prediction_date",
)


@dataclass(frozen=True)
class RetrainingPolicy:
    """Retraining triggers and promotion criteria.

    Attributes:
        training_days: Length of the training window.
        watch_days: Length of the trailing window for error and drift, and the cooldown between retraining
            attempts. A full week prevents low Sunday demand from being flagged as drift.
        max_mae: Trailing mean absolute error at or above which retraining is triggered.
        max_psi: Population stability index, relative to the training data, above which retraining is triggered.
        test_days: Number of most recent days held out from challenger training, so that both models are
            compared on unseen data.
        max_test_mse: Maximum holdout MSE allowed by the quality gate.
    """

    training_days: int = 91
    watch_days: int = 7
    max_mae: float = GOOD_MAE
    max_psi: float = DRIFT_THRESHOLD
    test_days: int = 1
    max_test_mse: float = BASE.max_test_mse

    def reason_to_retrain(self, health: Row) -> str | None:
        """Return the retraining trigger, if any. Without recent labels to evaluate a challenger on, return None."""
        if health.trailing_mae is None:
            return None
        if health.trailing_mae >= self.max_mae:
            return "error"
        return (
            "drift"
            if any(health[metric] > self.max_psi for metric in DRIFT_MEASURES)
            else None
        )


DEFAULT_POLICY = RetrainingPolicy()


def retrain_on_drift(
    warehouse: Warehouse,
    policy: RetrainingPolicy = DEFAULT_POLICY,
    *,
    deployment: Deployment = BASE.deployment,
    boosting: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    now: datetime | None = None,
) -> DataFrame:
    """Score pending morning batches from the ingest log with the promoted model, retraining as needed.

    At the end of each day, the job checks the champion's trailing error and the drift in fill rate and demand. If a
    threshold is breached, a challenger is trained on earlier labels and evaluated on that day's. It is promoted,
    effective the next morning, only if it passes the quality gate and is no worse than the champion. If there is no
    promoted model, nothing is scored until an initial model passes the gate. No step uses future labels, so dates up
    to the promoted model's training cutoff are skipped. Retrained models inherit its feature view versions.

    A date is complete once it or a later date has evaluated predictions, so the job can run at any time and resume
    after an interruption. After a rollback, no earlier date counts as complete. A promoted model trained on
    rolled-back data is replaced by its latest unaffected predecessor, or by a new initial model if there is none.

    Returns:
        One row per scored date, with the model version, error and drift metrics, and any retraining decision.
        Rows from all runs are persisted in ``model_health``.
    """
    registry = Registry(warehouse)
    now = now or utc_now()
    health_table = warehouse.table(MODEL_HEALTH)
    is_current_history = col("history_id").eqNullSafe(warehouse.history_id)
    completed_rows = sorted(health_table.read().filter(is_current_history).collect())
    while completed_rows and not (
        completed_rows[-1].predictions_evaluated
        or completed_rows[-1].decision == gate.PROMOTE
    ):
        completed_rows.pop()
    promoted = registry.promoted(MODEL_NAME)
    latest_row = completed_rows[-1] if completed_rows else None
    if (
        promoted
        and latest_row
        and latest_row.decision == gate.PROMOTE
        and latest_row.model_version == promoted.version
    ):
        # The previous run was interrupted after recording this promotion but before applying it.
        promoted = _challenger_artifact(warehouse, latest_row.prediction_date, policy)
        registry.promote(promoted, now)
    mornings = distinct_days(logged_days(warehouse.ingest_log, MORNING), "batch_date")
    if (
        promoted
        and mornings
        and (
            unaffected := _find_model_unaffected_by_rollback(
                registry, promoted, mornings[0]
            )
        )
        != promoted
    ):
        if promoted := unaffected:
            registry.promote(promoted, now)
    champion = promoted and _Version.load(registry, promoted)

    last_completed_date = latest_row.prediction_date if latest_row else date.min
    train_end = champion.trained_on[1] if champion else date.min
    if pending_days := [
        day for day in mornings if day > max(last_completed_date, train_end)
    ]:
        pinned_deployment = (
            pin_training_view_versions(warehouse, promoted, deployment)
            if promoted
            else deployment
        )
        _RetrainingLoop(
            warehouse, pending_days, champion, policy, pinned_deployment, boosting, now
        ).run(_last_retraining_date(completed_rows))
    return (
        health_table.read_days(pending_days)
        .filter(is_current_history)
        .drop("history_id")
    )


class _Version(NamedTuple):
    """A fitted model with its registry artifact and training date range."""

    artifact: Artifact
    model: FillRateModel
    trained_on: tuple[date | None, date]

    @classmethod
    def load(cls, registry: Registry, artifact: Artifact) -> "_Version":
        model = FillRateModel.load(registry, artifact)
        if model.feature_set_name != FORECAST.name:
            raise VersionError(
                f"The {artifact} uses same-day features and cannot forecast"
            )
        train_start, train_end = (
            day and date.fromisoformat(day)
            for day in registry.require(artifact)["trained_on"]
        )
        return cls(artifact, model, (train_start, train_end))


class _RetrainingOutcome(NamedTuple):
    """Result of a daily retraining check. All fields are None if retraining was not triggered."""

    reason: str | None = None
    champion_mse: float | None = None
    challenger_mse: float | None = None
    decision: str | None = None


def _trailing_date_range(end_date: date, num_days: int) -> tuple[date, date]:
    return end_date - timedelta(num_days - 1), end_date


def _challenger_artifact(
    warehouse: Warehouse, retrain_date: date, policy: RetrainingPolicy
) -> Artifact:
    """Build an artifact versioned by training end date and history ID, so versions are not reused after a rollback."""
    history_suffix = (
        f"_{history_id[:8]}" if (history_id := warehouse.history_id) else ""
    )
    return Artifact(
        MODEL,
        MODEL_NAME,
        f"through_{retrain_date - timedelta(policy.test_days):%Y%m%d}{history_suffix}",
    )


def _find_model_unaffected_by_rollback(
    registry: Registry, model: Artifact | None, first_batch_date: date
) -> Artifact | None:
    """Return the latest model in this lineage that belongs to the current history or used no daily batch in training."""
    while manifest := model and registry.manifest(model):
        train_end = date.fromisoformat(manifest["trained_on"][1])
        if (
            manifest["history_id"] == registry.warehouse.history_id
            or train_end < first_batch_date
        ):
            return model
        model = manifest.get("succeeds") and model._replace(
            version=manifest["succeeds"]
        )
    return None


def _last_retraining_date(completed_rows: Sequence[Row]) -> date | None:
    """Return the date of the last retraining attempt, defaulting to the day before the first completed date."""
    if not completed_rows:
        return None
    attempt_dates = (row.prediction_date for row in completed_rows if row.decision)
    return max(attempt_dates, default=completed_rows[0].prediction_date - timedelta(1))


class _RetrainingLoop:
    """A single run of the loop. Each model's health is computed in one query for all pending days, not one per day."""

    def __init__(
        self,
        warehouse: Warehouse,
        mornings: list[date],
        champion: _Version | None,
        policy: RetrainingPolicy,
        deployment: Deployment,
        boosting: BoostingParams,
        now: datetime,
    ) -> None:
        self._warehouse = warehouse
        self._registry = Registry(warehouse)
        self._mornings = mornings
        self._champion = champion
        self._policy = policy
        self._boosting = boosting
        self._now = now
        lookback_days = (
            max(policy.training_days + policy.test_days, policy.watch_days) + 1
        )
        required_days = {
            day
            for end_date in mornings
            for day in date_range(*_trailing_date_range(end_date, lookback_days))
        }
        if champion and "drift_reference" not in self._registry.require(
            champion.artifact
        ):
            start_date, end_date = champion.trained_on
            required_days.update(
                date_range(
                    start_date
                    or warehouse.occupancy.agg(F.min("occupancy_date")).first()[0]
                    or end_date,
                    end_date,
                )
            )
        days = sorted(required_days)
        occupancy_df = settled_occupancy(warehouse.read_days(OCCUPANCY, days))
        labels_df = occupancy_df.select(*OCCUPANCY.key, LABEL).toDF(*VIEW_KEY, LABEL)
        spine_df = build_scoring_spine(warehouse.sites, days).join(
            labels_df, list(VIEW_KEY), "left"
        )
        self._dataset = run_snapshot(
            warehouse, FORECAST, spine_df, days[0], days[-1], deployment, now
        )
        self._panel = self._dataset.rows
        self._labelled = self._panel.filter(col(LABEL).isNotNull())

    def run(self, last_retrain_date: date | None) -> None:
        champion, pending_days = (
            (self._champion, self._mornings) if self._champion else self._first_model()
        )
        while pending_days:
            last_retrain_date = last_retrain_date or pending_days[0] - timedelta(1)
            health_by_date = self._watch(champion, pending_days)
            health_rows = []
            new_champion = None
            for day in pending_days:
                outcome = _RetrainingOutcome()
                cooldown_elapsed = (
                    day - last_retrain_date
                ).days >= self._policy.watch_days
                if cooldown_elapsed and (
                    reason := self._policy.reason_to_retrain(health_by_date[day])
                ):
                    last_retrain_date = day
                    new_champion, outcome = self._challenge(champion, day, reason)
                health_rows.append((*health_by_date[day], *outcome))
                if new_champion:
                    break
            self._record(champion, pending_days[: len(health_rows)], health_rows)
            if new_champion:
                self._registry.promote(new_champion.artifact, self._now)
            champion = new_champion
            pending_days = pending_days[len(health_rows) :]

    def _first_model(self) -> tuple[_Version | None, list[date]]:
        """Promote the first model to pass the quality gate and return it with the remaining batch dates."""
        next_attempt_date = date.min
        for index, day in enumerate(self._mornings):
            if day >= next_attempt_date:
                model, outcome = self._challenge(None, day - timedelta(1), "no model")
                if model:
                    self._registry.promote(model.artifact, self._now)
                    return model, self._mornings[index:]
                if outcome.challenger_mse is not None:
                    next_attempt_date = day + timedelta(self._policy.watch_days)
        return None, []

    def _watch(self, version: _Version, days: Sequence[date]) -> dict[date, Row]:
        """Compute daily health metrics as if this version scored all ``days``, including its earlier predictions."""
        version_name, (window_start, _) = (
            version.artifact.version,
            _trailing_date_range(days[0], self._policy.watch_days),
        )
        predictions_df = self._warehouse.table(PREDICTIONS).read_days(
            date_range(window_start, days[0] - timedelta(1))
        )
        prior_scores_df = predictions_df.filter(
            col("model_version") == version_name
        ).select("site_id", "prediction_date", SCORE)
        features_df = self._panel.filter(
            is_in_date_range(TIME_COLUMN, window_start, None)
        )
        is_pending = is_in_dates(TIME_COLUMN, days)
        scored_df = version.model.score(features_df.filter(is_pending)).unionByName(
            features_df.filter(~is_pending).join(
                prior_scores_df.toDF(*VIEW_KEY, SCORE), list(VIEW_KEY), "left"
            )
        )
        versioned_df = scored_df.withColumn("model_version", lit(version_name))
        health_df = daily_health(
            versioned_df, self._drift_reference(version), self._policy.watch_days
        )
        return {row.prediction_date: row for row in health_df.collect()}

    def _drift_reference(self, version: _Version) -> dict[str, list[int]]:
        """Return baseline histograms for the full training window, computed once and cached in the model manifest."""
        reference = self._registry.require(version.artifact).get("drift_reference")
        if reference is None:
            reference = drift_reference(
                self._panel.filter(is_in_date_range(TIME_COLUMN, *version.trained_on))
            )
            self._registry.amend(version.artifact, drift_reference=reference)
        return reference

    def _challenge(
        self, champion: _Version | None, day: date, reason: str
    ) -> tuple[_Version | None, _RetrainingOutcome]:
        """Train and evaluate a challenger as of the end of ``day``. Save and return it if it qualifies for promotion."""
        holdout_df = self._labelled.filter(
            is_in_date_range(
                TIME_COLUMN, *_trailing_date_range(day, self._policy.test_days)
            )
        )
        if holdout_df.isEmpty():
            return None, _RetrainingOutcome(reason, decision=gate.ALERT)
        try:
            challenger = self._fit_or_load(day)
        except NoDataError:
            return None, _RetrainingOutcome(reason, decision=gate.ALERT)
        challenger_metrics = challenger.model.measure(holdout_df).first()
        champion_mse = (
            champion.model.measure(holdout_df).first().mse if champion else None
        )
        max_mse = (
            min(champion_mse, self._policy.max_test_mse)
            if champion
            else self._policy.max_test_mse
        )
        if challenger_metrics.mse > max_mse:
            gate.record_failure(
                self._warehouse,
                challenger.artifact.version,
                challenger_metrics.mse,
                max_mse,
            )
            return None, _RetrainingOutcome(
                reason, champion_mse, challenger_metrics.mse, gate.ALERT
            )
        if not self._registry.manifest(challenger.artifact):
            metadata = {
                "trained_on": challenger.trained_on,
                "metrics": {"test": challenger_metrics.asDict()},
            }
            previous_version = champion and champion.artifact.version
            challenger.model.save(
                self._registry,
                challenger.artifact,
                self._dataset,
                succeeds=previous_version,
                **metadata,
            )
        return challenger, _RetrainingOutcome(
            reason, champion_mse, challenger_metrics.mse, gate.PROMOTE
        )

    def _fit_or_load(self, retrain_date: date) -> _Version:
        artifact = _challenger_artifact(self._warehouse, retrain_date, self._policy)
        if self._registry.manifest(artifact):
            return _Version.load(self._registry, artifact)
        training_range = _trailing_date_range(
            retrain_date - timedelta(self._policy.test_days), self._policy.training_days
        )
        train_df = self._labelled.filter(is_in_date_range(TIME_COLUMN, *training_range))
        return _Version(
            artifact,
            FillRateModel.fit(train_df, FORECAST, self._boosting),
            training_range,
        )

    def _record(
        self, version: _Version, days: Sequence[date], health_rows: Sequence[tuple]
    ) -> None:
        """Write this version's forecasts for ``days``, then the health rows that mark those days as processed."""
        forecasts_df = version.model.score(
            self._panel.filter(is_in_dates(TIME_COLUMN, days))
        )
        store_forecasts(
            self._warehouse,
            forecasts_df,
            days,
            lit(version.artifact.version),
            self._now,
        )
        history_id = self._warehouse.history_id
        health_df = small_frame(
            self._warehouse.spark,
            ((*row, history_id) for row in health_rows),
            MODEL_HEALTH.schema,
        )
        self._warehouse.table(MODEL_HEALTH).rewrite(health_df)
