"""Tests for report queries on small tables with hand-calculated expected results."""

import math

import pytest

from sitecast.plans.discovery import all_queries
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    at,
    attempt,
    day,
    make_ingest_log_rows,
    parcel,
    prediction,
    report,
    site,
    write_tables,
)

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        approx_rows = [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in expected
        ]
        assert (
            collect_sorted_rows(
                all_queries()[query_name](spark, write_tables(tmp_path, **tables))
            )
            == approx_rows
        )

    return assert_query_result


def catalogue(*entries):
    fields = ("artifact_kind", "artifact_name", "version_name")
    return [
        dict(
            zip(fields, artifact, strict=True),
            artifact_id=artifact_id,
            created_on=at(artifact_id),
            is_default=is_default,
        )
        | dict(
            built_from=[dict(zip(fields, source, strict=True)) for source in sources]
        )
        for artifact_id, (artifact, is_default, *sources) in enumerate(entries)
    ]


def test_concept_drift_pairs_rates_exactly_a_week_apart(check):
    # The latest day (100) comes from an unknown site, so the baseline window is days 10-70 and the current window is 85-100.
    baseline = [
        report(1, 3, 0.1),
        report(1, 10, 0.2),
        report(1, 17, 0.4),
        report(1, 25, 0.9),
    ]
    current = [
        report(1, 78, 0.5),
        report(1, 85, 0.5),
        report(1, 92, 0.1),
        report(1, 92, 0.7, created_at=at(93)),
    ]
    expected = [
        ("SHOP", "baseline", 2, 0.15, 0.3, 2.0, 1.0),
        ("SHOP", "current", 2, 0.5, 0.6, None, None),
    ]
    check(
        "concept_drift",
        expected,
        sites=[site(1)],
        occupancy=[*baseline, *current, report(9, 100, 0.5)],
    )


def test_baseline_averages_reported_days_in_previous_week(check):
    occupancy = [
        report(1, 1, 0.9),
        report(1, 2, 0.2),
        report(1, 8, 0.4),
        report(1, 9, 0.7),
    ]
    occupancy += [report(2, 8, 0.5), report(2, 9, 0.5)]
    check(
        "baseline_comparison",
        [("v1", "LOCKER", 1, 0.25, 0.0, None), ("v1", "SHOP", 2, 0.1, 0.4, 0.25)],
        sites=[site(1), site(2, site_type="LOCKER")],
        occupancy=occupancy,
        predictions=[prediction(1, 9, 0.6)] * 2
        + [prediction(1, 1, 0.1), prediction(2, 9, 0.75)],
    )


def test_version_comparison_uses_latest_predictions_for_shared_keys(check):
    champion = [prediction(1, 1, 0.7), prediction(2, 1, 0.6), prediction(3, 1, 0.0)]
    challenger = [
        prediction(1, 1, 1.0, "v2"),
        prediction(1, 1, 0.5, "v2", prediction_timestamp=at(1, 7)),
    ]
    check(
        "compare_model_versions",
        [("v2", "v1", 2, 0.15, 0.05, 1, 0)],
        artifact_versions=catalogue(
            *(
                (("model", "capacity_model", version), version == "v1")
                for version in ("v1", "v2")
            )
        ),
        occupancy=[report(site_id, 1, 0.5) for site_id in (1, 2, 3)],
        predictions=[*champion, *challenger, prediction(2, 1, 0.4, "v2")],
    )


def test_thresholds_are_exclusive_and_missing_reports_count_as_zero_occupancy(check):
    check(
        "alert_threshold_review",
        [
            ("v1", 80, 3, 2, 1, 1, 50.0, 50.0),
            ("v1", 85, 3, 1, 0, 1, 0.0, 0.0),
            ("v1", 90, 3, 0, 0, 0, None, None),
        ],
        predictions=[
            prediction(1, 1, 0.85),
            prediction(2, 1, 0.9),
            prediction(3, 1, 0.1),
            prediction(1, 2, 1.0),
        ],
        occupancy=[report(1, 1, 0.9), report(3, 1, 0.85), report(1, 2, 1.0)],
        ingest_log=make_ingest_log_rows((1, "evening"), (2, "morning")),
    )


def test_rolling_mae_is_weighted_by_match_count_over_seven_calendar_days(check):
    check(
        "retraining_decision",
        [
            ("v1", day(1), 3, 0.05, 0.05, "excellent"),
            ("v1", day(7), 1, 0.25, 0.1, "good"),
        ]
        + [("v1", day(8), 1, 0.15, 0.2, "retrain")],
        predictions=[
            prediction(1, day_number, rate)
            for day_number, rate in [(1, 0.55)] * 3 + [(7, 0.25), (8, 0.65), (9, 1.0)]
        ],
        occupancy=[report(1, day_number, 0.5) for day_number in (1, 7, 8)],
    )


def test_regression_metrics_include_boundary_day_in_both_splits(check):
    check(
        "regression_metrics",
        [
            ("v1", "test", 2, 0.05, 0.05**0.5, 0.2, -4.0),
            ("v1", "validation", 1, 0.01, 0.1, 0.1, None),
        ],
        predictions=[
            prediction(1, 9, 0.0),
            prediction(1, 25, 0.5),
            prediction(1, 40, 0.3, actual_fill_rate=0.3),
        ],
        occupancy=[report(1, 9, 1.0), report(1, 25, 0.4), report(1, 40, 0.6)],
    )


def test_training_serving_skew_flags_data_loaded_after_prediction(check):
    corrected_reports = [
        report(1, 1, 0.2),
        report(1, 1, 0.3, created_at=at(5)),
        report(1, 3, 0.9),
    ]
    check(
        "training_serving_skew",
        [
            (1, day(3), "v1", at(3, 6), day(1), 0.2, day(1), 0.3, True),
            (2, day(3), "v1", at(3, 6), day(2), 0.4, day(2), 0.4, False),
            (3, day(3), "v1", at(3, 6), None, None, day(2), 0.5, True),
            (4, day(3), "v1", at(3, 6), None, None, None, None, False),
        ],
        predictions=[prediction(site_id, 3, 0.5) for site_id in (1, 2, 3, 4)],
        occupancy=[
            *corrected_reports,
            report(2, 2, 0.4, created_at=at(3, 6)),
            report(3, 2, 0.5, created_at=None),
        ],
    )


def test_ingest_log_reconciliation_uses_latest_entry_per_load(check):
    morning, morning_retry, evening = make_ingest_log_rows(
        (1, "morning"), (1, "morning"), (1, "evening")
    )
    check(
        "reconcile_ingest_log",
        [
            (day(1), "evening", 1, 0, 0, -1, False),
            (day(1), "morning", 3, 3, 1, 0, True),
        ],
        ingest_log=[
            morning,
            morning_retry | dict(records_added=3, load_status="FAILED"),
            evening,
        ],
        parcels=[
            parcel("A", 1, created_at=at(1, 23)),
            parcel("A", 1, created_at=at(2, 0)),
            parcel("B", 2),
        ],
        delivery_attempts=[attempt("A", 1)],
    )


def test_occupancy_reports_are_reconciled_with_recorded_deliveries(check):
    check(
        "reconcile_occupancy",
        [
            (1, day(1), 1, 2, -0.1, "REPORT_TOO_LOW"),
            (1, day(2), 2, 2, 0.0, "CONSISTENT"),
            (1, day(3), None, 2, None, "REPORT_MISSING"),
            (1, day(4), None, 2, None, "REPORT_AWAITED"),
            (9, day(1), 5, None, 0.5, "CONSISTENT"),
        ],
        sites=[site(1)],
        delivery_attempts=[
            attempt("A", day_number, site_id)
            for day_number in (1, 2, 3, 4)
            for site_id in (1, 1, 9)
        ],
        occupancy=[
            report(1, 1, 0.9),
            report(1, 1, 0.1, created_at=at(2)),
            report(1, 2, 0.2),
            report(9, 1, 0.5),
        ],
        ingest_log=make_ingest_log_rows((4, "morning")),
    )


def test_parcel_is_assigned_to_nearest_site_with_ties_broken_by_lowest_id(check):
    check(
        "nearest_site_demand",
        [
            (1, day(1), 2, 0.001 * METRES_PER_DEGREE, 0.5),
            (3, day(1), 1, 0.001 * METRES_PER_DEGREE, None),
        ],
        sites=[
            site(2),
            site(1, capacity=4, is_active=False),
            site(3, capacity=0, lat=50.005),
        ],
        parcels=[parcel("A", lat=lat) for lat in (50.0, 50.002, 50.004, 50.02, 999.0)],
    )


def test_delivery_success_uses_seven_day_lookback_and_point_in_time_parcel_join(check):
    delivered = dict(delivery_status="DELIVERED_TO_CUSTOMER")
    attempts = [
        attempt("A", 2, **delivered),
        *[attempt("A", 2)] * 3,
        attempt("A", 9, **delivered),
        attempt("A", 10),
    ]
    check(
        "delivery_success_features",
        [(1, day(2), 4, 1, None), (1, day(9), 1, 1, 0.25), (1, day(10), 1, 0, 1.0)],
        sites=[site(1)],
        parcels=[parcel("A", 2), parcel("A", 11, lat=51.0)],
        delivery_attempts=[attempt("A", 1), *attempts, attempt("A", 11, 1)],
    )


def test_feature_view_impact_counts_distinct_downstream_datasets_and_models(check):
    used_view = ("feature_view", "demand", "1.0")
    unused_view = ("feature_view", "demand", "1.1")
    full_dataset = ("dataset", "labels", "v1")
    train_split = ("dataset", "labels", "v1_train")
    models = [
        (("model", "capacity_model", "v1"), True, train_split, full_dataset),
        (("model", "other_model", "v1"), False, train_split),
    ]
    datasets = [(full_dataset, False, used_view), (train_split, False, full_dataset)]
    check(
        "feature_view_impact",
        [("demand", "1.0", 2, 2, True, 2), ("demand", "1.1", 0, 0, False, 0)],
        artifact_versions=catalogue(
            (used_view, False), (unused_view, False), *datasets, *models
        ),
        predictions=[
            prediction(1, 1, 0.5),
            prediction(2, 1, 0.5),
            prediction(1, 1, 0.5, "v2"),
        ],
    )
