"""Tests for model holdout accuracy and lifecycle rules, since models have no reference SQL to compare against."""

from datetime import date, timedelta
from pathlib import Path
from statistics import fmean
from unittest.mock import patch

import pyarrow.compute as pc
import pytest

from sitecast.catalogue.registry import Artifact, Registry
from sitecast.catalogue.versions import trace_prediction_lineage
from sitecast.errors import VersionError
from sitecast.features.store import FeatureStore
from sitecast.features.views import GEOSPATIAL, LEAK_FREE, FeatureSet
from sitecast.functions.dates import CALENDAR_FEATURES, date_range
from sitecast.jobs import scoring, training
from sitecast.jobs.drift_retraining import (
    MODEL_HEALTH,
    RetrainingPolicy,
    retrain_on_drift,
)
from sitecast.jobs.loading import rollback_batches
from sitecast.jobs.logbook import log_success
from sitecast.models.boosting import BoostingParams, FillRateModel
from sitecast.models.gate import GATE_ALERTS
from sitecast.plans.models import queries
from sitecast.plans.plain_sql import plain_sql
from sitecast.session import run_in_parallel, small_frame
from sitecast.settings import MODEL_NAME, Deployment, SplitDays
from sitecast.sources.schemas import MODEL, OCCUPANCY
from sitecast.sources.warehouse import Warehouse, ScratchWarehouse
from tests.support.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.support.stops import SimulatedCrashError
from tests.support.tables import (
    NOW,
    append_rows,
    day,
    make_ingest_log_rows,
    report,
    site,
    make_warehouse,
    write_tables,
)

TINY_BOOSTING = BoostingParams(trees=2, max_depth=3, min_rows_per_leaf=1)


class Labels:
    """Distinct labels from the input tables, used to compute expected counts and baselines independently."""

    def __init__(self, data_dir):
        self.rows = collect_sorted_rows(run_sql(data_dir, plain_sql("distinct_labels")))
        self.sites = [
            row[0]
            for row in collect_sorted_rows(
                run_sql(data_dir, "SELECT site_id FROM sites")
            )
        ]
        self.latest = max(label_date for _, label_date, _ in self.rows)

    def ago(self, days):
        return self.latest - timedelta(days)

    def between(self, start_date, end_date):
        return [row for row in self.rows if start_date <= row[1] <= end_date]

    def baseline_error(self, train_range, test_range):
        mean = fmean(rate for *_, rate in self.between(*train_range))
        return fmean((rate - mean) ** 2 for *_, rate in self.between(*test_range))

    def error_of(self, scored_df, date_column):
        scores = {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                scored_df, "site_id", date_column, "predicted_fill_rate"
            )
        }
        assert all(0 <= score <= 1 for score in scores.values())
        return fmean(
            (scores[row[:2]] - row[2]) ** 2 for row in self.rows if row[:2] in scores
        )


@pytest.fixture(scope="module")
def labels(data_dirs):
    return Labels(data_dirs["medium"])


def test_reloaded_model_matches_original_scores_with_null_features(spark, tmp_path):
    schema = "fill_rate double, " + ", ".join(
        f"{name} int" for name in CALENDAR_FEATURES
    )
    df = small_frame(
        spark,
        [
            (rate, *[value] * 6)
            for rate, value in [(0.25, 1), (0.5, 2), (3.0, None)] * 5
        ],
        schema,
    )
    model = FillRateModel.fit(
        df, FeatureSet("calendar", (), adds_calendar=True), TINY_BOOSTING
    )
    registry = Registry(Warehouse(spark, tmp_path))
    artifact = Artifact(MODEL, "example", "1")
    model.save(registry, artifact)
    scores = collect_sorted_rows(
        FillRateModel.load(registry, artifact).score(df),
        "fill_rate",
        "predicted_fill_rate",
    )
    assert scores == collect_sorted_rows(
        model.score(df), "fill_rate", "predicted_fill_rate"
    )
    assert dict(scores) == pytest.approx({0.25: 0.25, 0.5: 0.5, 3.0: 1.0})
    with pytest.raises(VersionError, match="exists already"):
        model.save(registry, artifact)


def make_network_warehouse(spark, data_dir, fill_rate_fn, mornings):
    sites = [site(site_id) for site_id in range(1, 13)]
    occupancy = [
        report(site_id, day_num, fill_rate_fn(site_id, day_num))
        for site_id in range(1, 13)
        for day_num in range(1, 25)
    ]
    log = make_ingest_log_rows(*((day_num, "morning") for day_num in mornings))
    return ScratchWarehouse(
        spark, write_tables(data_dir, sites=sites, occupancy=occupancy, ingest_log=log)
    )


def test_model_is_registered_and_served_only_after_passing_gate(spark, tmp_path):
    warehouse = make_network_warehouse(
        spark,
        tmp_path,
        lambda site_id, day_num: site_id / 20 + day_num / 100,
        mornings=[25, 26],
    )
    options = dict(split_days=SplitDays(12, 3, 3, 1), boosting=TINY_BOOSTING, now=NOW)

    failed_result = training.train_and_promote(warehouse, max_test_mse=0.0, **options)
    assert set(collect_sorted_rows(failed_result, "decision")) == {("send_alert",)}
    assert collect_sorted_rows(
        warehouse.read(GATE_ALERTS), "model_version", "threshold"
    ) == [("v20250101_120000", 0.0)]
    assert not Path(warehouse.folder, "models").exists()
    with pytest.raises(VersionError, match="train one first"):
        scoring.score_pending(warehouse)

    training.train_and_promote(warehouse, **options)
    registry = Registry(warehouse)
    manifest = registry.require(registry.resolve(MODEL, MODEL_NAME, fallback=False))
    assert (
        set(manifest["metrics"]) == {"train", "validation", "test"}
        and len(manifest["features"]) == 20
    )
    for expected in ({(day(25), True)}, {(day(26), True)}, set()):
        assert (
            set(
                collect_sorted_rows(
                    scoring.score_pending(warehouse, threshold=0.0),
                    "prediction_date",
                    "is_alert",
                )
            )
            == expected
        )
    scoring.score_pending(warehouse, day(25))
    assert warehouse.predictions.count() == 24

    lineage = collect_sorted_rows(
        trace_prediction_lineage(warehouse.predictions, warehouse.artifact_versions),
        "depth",
        "artifact_kind",
    )
    assert lineage == [
        (0, "model"),
        (1, "dataset"),
        (2, "dataset"),
        (3, "feature_view"),
        (3, "feature_view"),
    ]


def test_retraining_promotes_better_model_after_fill_rate_shift(spark, tmp_path):
    warehouse = make_network_warehouse(
        spark,
        tmp_path,
        lambda _, day_num: 0.1 if day_num < 18 else 0.9,
        mornings=range(13, 23),
    )
    policy = RetrainingPolicy(training_days=12, watch_days=4, max_mae=0.5, max_psi=99.0)
    health_rows = sorted(
        retrain_on_drift(warehouse, policy, boosting=TINY_BOOSTING, now=NOW).collect()
    )

    assert [
        (row.prediction_date, row.retrain_reason, row.decision)
        for row in health_rows
        if row.decision
    ] == [(day(20), "error", "promote_model")]
    assert [row.mae for row in health_rows] == pytest.approx(
        [0] * 5 + [0.8] * 3 + [0] * 2, abs=1e-6
    )
    served_versions = sorted(
        {(row.prediction_date, row.model_version) for row in health_rows}
    )
    assert collect_sorted_rows(
        warehouse.predictions, "prediction_date", "model_version"
    ) == sorted(served_versions * 12)
    assert (
        Registry(warehouse).resolve(MODEL, MODEL_NAME).version
        == health_rows[-1].model_version
        != health_rows[0].model_version
    )

    with patch.object(
        FillRateModel,
        "fit",
        side_effect=AssertionError("A second run has nothing to fit"),
    ):
        retrain_on_drift(warehouse, policy, boosting=TINY_BOOSTING)
    assert collect_sorted_rows(
        warehouse.predictions, "prediction_date", "model_version"
    ) == sorted(served_versions * 12)


def test_retraining_resumes_incrementally_and_matches_single_run(spark, tmp_path):
    def make_drifted_warehouse(subdir, mornings):
        return make_network_warehouse(
            spark,
            tmp_path / subdir,
            lambda _, day_num: 0.1 if day_num < 18 else 0.9,
            mornings,
        )

    def run_retraining(warehouse):
        policy = RetrainingPolicy(
            training_days=12, watch_days=4, max_mae=0.5, max_psi=99.0
        )
        return [
            row[0]
            for row in collect_sorted_rows(
                retrain_on_drift(warehouse, policy, boosting=TINY_BOOSTING, now=NOW)
            )
        ]

    single_run = make_drifted_warehouse("at once", range(13, 23))
    incremental = make_drifted_warehouse("in steps", range(13, 20))
    run_in_parallel(spark, run_retraining, [single_run, incremental])
    log_success(
        incremental, "morning", {day(day_num): 1 for day_num in (20, 21, 22)}, NOW
    )
    with patch.object(
        Registry, "promote", side_effect=SimulatedCrashError
    ), pytest.raises(SimulatedCrashError):
        run_retraining(incremental)
    with patch.object(
        FillRateModel,
        "fit",
        side_effect=AssertionError("The challenger is saved already"),
    ):
        assert run_retraining(incremental) == [day(21), day(22)]
    assert_results_equal(incremental.read(MODEL_HEALTH), single_run.read(MODEL_HEALTH))
    assert_results_equal(incremental.predictions, single_run.predictions)
    lineage = trace_prediction_lineage(
        incremental.predictions, incremental.artifact_versions
    )
    views = lineage.filter("artifact_kind = 'feature_view'")
    assert (
        collect_sorted_rows(views, "model_version")
        == [("through_20240711",)] * 2 + [("through_20240719",)] * 2
    )


def test_retraining_rescores_all_days_after_rollback(spark, tmp_path):
    occupancy = [
        report(site_id, day_num, 0.1 if day_num < 18 else 0.9)
        for day_num in range(1, 23)
        for site_id in range(12)
    ]
    log = make_ingest_log_rows(*((day_num, "morning") for day_num in range(17, 23)))
    warehouse = make_warehouse(
        spark,
        tmp_path,
        sites=list(map(site, range(12))),
        occupancy=occupancy,
        ingest_log=log,
    )
    initial_model = training.train_on_range(
        warehouse, None, day(16), version="first", promote=True, boosting=TINY_BOOSTING
    )

    def run_and_get_served_versions():
        policy = RetrainingPolicy(
            training_days=6, watch_days=4, max_mae=0.5, max_psi=99.0
        )
        served_versions = collect_sorted_rows(
            retrain_on_drift(warehouse, policy, boosting=TINY_BOOSTING),
            "prediction_date",
            "model_version",
        )
        assert collect_sorted_rows(
            warehouse.predictions, "prediction_date", "model_version"
        ) == sorted(served_versions * 12)
        assert [
            prediction_date for prediction_date, _ in served_versions
        ] == date_range(day(17), day(22))
        return [version for _, version in served_versions]

    before = run_and_get_served_versions()
    # The drift reference covers all 16 training days of the initial model, although later models train on only 6.
    assert (
        sum(
            Registry(warehouse).require(initial_model)["drift_reference"][
                "fill_rate_psi"
            ]
        )
        == 16 * 12
    )
    rollback_batches(warehouse, confirm=True)
    append_rows(warehouse, OCCUPANCY, *occupancy[16 * 12 :])
    log_success(
        warehouse, "morning", {day(day_num): 1 for day_num in range(17, 23)}, NOW
    )
    after = run_and_get_served_versions()
    assert (
        before[:4] == after[:4] == ["first"] * 4
        and len({"first", before[-1], after[-1]}) == 3
    )


def test_retraining_does_not_promote_models_that_fail_gate(spark, tmp_path):
    warehouse = make_network_warehouse(
        spark,
        tmp_path,
        lambda _, day_num: 0.1 if day_num < 18 else 0.9,
        mornings=range(15, 22),
    )
    policy = RetrainingPolicy(
        training_days=12, watch_days=4, max_mae=9.0, max_test_mse=-1.0
    )
    assert retrain_on_drift(warehouse, policy, boosting=TINY_BOOSTING).isEmpty()
    assert (
        Registry(warehouse).resolve(MODEL, MODEL_NAME) is None
        and warehouse.read(GATE_ALERTS).count() == 2
    )

    promoted = training.train_on_range(
        warehouse, None, day(16), promote=True, boosting=TINY_BOOSTING
    )
    health_rows = sorted(
        retrain_on_drift(warehouse, policy, boosting=TINY_BOOSTING).collect()
    )
    assert [row[:2] for row in health_rows] == [
        (day(day_num), promoted.version) for day_num in range(17, 22)
    ]
    assert [
        (row.retrain_reason, row.decision) for row in health_rows if row.decision
    ] == [("drift", "send_alert")]
    assert (
        Registry(warehouse).promoted(MODEL_NAME) == promoted
        and warehouse.read(GATE_ALERTS).count() == 3
    )


def test_scoring_uses_feature_view_versions_from_training_unless_pinned(
    spark, tmp_path
):
    warehouse = make_network_warehouse(
        spark, tmp_path, lambda site_id, _: site_id / 20, mornings=[]
    )
    training.train_on_range(warehouse, None, day(24), boosting=TINY_BOOSTING)
    wider_radius_deployment = Deployment(
        {GEOSPATIAL.name: "1.1"}, parameters={GEOSPATIAL.name: {"metres": 2000}}
    )
    FeatureStore(warehouse).publish([GEOSPATIAL], wider_radius_deployment)
    for pins, expected in [({}, "1.0"), ({GEOSPATIAL.name: "1.1"}, "1.1")]:
        snapshot = scoring.score_range(
            warehouse, day(25), day(27), view_pins=pins
        ).snapshot
        assert snapshot.view_versions == {
            LEAK_FREE.name: "1.0",
            GEOSPATIAL.name: expected,
        }
        history = collect_sorted_rows(
            snapshot.rows.filter("site_id = 7"), "feature_date", "fill_rate_7d_avg"
        )
        assert [average for _, average in history] == pytest.approx([0.35, 0.3, 0.25])
