"""Tests for logistic loss and hyperparameter selection on the validation split."""

import pytest

from sitecast.catalogue.registry import Artifact, Registry
from sitecast.features.views import FeatureSet
from sitecast.functions.dates import CALENDAR_FEATURES
from sitecast.jobs.selection import MODEL_TRIALS, select_model
from sitecast.models.boosting import LOGISTIC, BoostingParams, FillRateModel
from sitecast.models.gate import GATE_ALERTS
from sitecast.session import run_in_parallel, small_frame
from sitecast.settings import MODEL_NAME, SplitDays
from sitecast.sources.schemas import MODEL
from sitecast.sources.warehouse import Warehouse, ScratchWarehouse
from tests.support.compare import collect_sorted_rows
from tests.support.tables import NOW, report, write_tables

CALENDAR = FeatureSet("calendar", (), adds_calendar=True)


def test_logistic_loss_fits_fractional_labels(spark, tmp_path):
    schema = "fill_rate double, " + ", ".join(
        f"{name} int" for name in CALENDAR_FEATURES
    )
    samples = [(0.3, 1), (0.6, 2), (0.8, 2), (0.0, None), (5.0, None)]
    train_df = small_frame(
        spark, [(rate, *[value] * 6) for rate, value in samples * 4], schema
    )
    boosting = BoostingParams(
        trees=6, max_depth=2, learning_rate=0.5, min_rows_per_leaf=1, loss=LOGISTIC
    )
    model = FillRateModel.fit(train_df, CALENDAR, boosting)
    scores = collect_sorted_rows(model.score(train_df), "month", "predicted_fill_rate")
    assert dict(scores) == pytest.approx({1: 0.3, 2: 0.7, None: 0.5}, abs=1e-4)

    registry = Registry(Warehouse(spark, tmp_path))
    artifact = Artifact(MODEL, "example", "1")
    model.save(registry, artifact)
    assert (
        collect_sorted_rows(
            FillRateModel.load(registry, artifact).score(train_df),
            "month",
            "predicted_fill_rate",
        )
        == scores
    )
    with pytest.raises(ValueError, match="loss"):
        BoostingParams(loss="absolute")


def test_test_split_labels_affect_quality_gate_but_not_model_selection(spark, tmp_path):
    shallow_params, deep_params = (
        BoostingParams(trees=1, max_depth=depth, min_rows_per_leaf=1)
        for depth in (0, 4)
    )

    def run_selection(has_label_shift):
        def get_fill_rate(day_number):
            return (
                9.0
                if has_label_shift and day_number > 22
                else 0.25 + 0.5 * (day_number % 7 == 0)
            )

        occupancy = [
            report(site_id, day_number, get_fill_rate(day_number))
            for site_id in range(3)
            for day_number in range(1, 30)
        ]
        warehouse = ScratchWarehouse(
            spark, write_tables(tmp_path / str(has_label_shift), occupancy=occupancy)
        )
        options = dict(split_days=SplitDays(14, 7, 7), feature_set=CALENDAR, now=NOW)
        return warehouse, select_model(
            warehouse, [shallow_params, deep_params, deep_params], **options
        )

    (stable_warehouse, passed), (shifted_warehouse, failed) = run_in_parallel(
        spark, run_selection, [False, True]
    )
    trials = collect_sorted_rows(
        stable_warehouse.read(MODEL_TRIALS),
        "candidate",
        "max_depth",
        "is_selected",
        "val_mean_squared",
    )
    assert trials[0][:3] == (0, 0, False) and trials[1:] == [
        (1, 4, True, 0),
        (2, 4, False, 0),
    ]
    assert collect_sorted_rows(failed.trials) == collect_sorted_rows(passed.trials)

    metadata = Registry(stable_warehouse).require(passed.model)
    assert BoostingParams(**metadata["boosting"]) == deep_params and set(
        metadata["metrics"]
    ) == {"validation", "test"}
    assert Registry(stable_warehouse).resolve(
        MODEL, MODEL_NAME
    ) == passed.model and not Registry(stable_warehouse).promoted(MODEL_NAME)
    assert (
        failed.model is Registry(shifted_warehouse).resolve(MODEL, MODEL_NAME) is None
    )
    assert shifted_warehouse.read(GATE_ALERTS).count() == 1
