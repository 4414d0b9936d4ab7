"""Tests for the stored output and validation checks of the loading, closing, evaluation and reporting jobs."""

from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from sitecast.errors import NoDataError, SchemaError, UnsafeWriteError
from sitecast.jobs import actuals, closing, cycle, loading, reporting, scoring
from sitecast.models.gate import GATE_ALERTS
from sitecast.monitoring.alerts import open_alerts
from sitecast.plans.models.queries import write_predictions
from sitecast.plans.monitoring import queries as monitoring
from sitecast.plans.plain_sql import plain_sql
from sitecast.quality.staging import PARCEL_FEED
from sitecast.sources.schemas import (
    PREDICTIONS,
    SITES,
    STAGED_ATTEMPTS,
    STAGED_PARCELS,
    STAGED_SCORES,
    STRING,
    TableSpec,
    columns,
)
from sitecast.sources.stored import StoredTable
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse, ScratchWarehouse
from tests.support.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.support.stops import SimulatedCrashError, stopping
from tests.support.tables import (
    NOW,
    attempt,
    day,
    make_ingest_log_rows,
    parcel,
    prediction,
    report,
    site,
    staged,
    make_warehouse,
    write_rows,
    write_tables,
)


def test_full_load_overwrites_tables_and_sets_load_timestamp(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path / "old",
        parcels=[parcel("old", 9)],
        occupancy=[report(1, 9, 0.5)],
    )
    source_dir = write_tables(
        tmp_path / "new",
        sites=[site(1)],
        parcels=[parcel("A")],
        delivery_attempts=[attempt("A", 2, 1)],
    )
    loading.full_load(TableReader(spark, source_dir), warehouse, NOW)
    assert collect_sorted_rows(warehouse.parcels, "tracking_number", "created_at") == [
        ("A", NOW)
    ]
    assert collect_sorted_rows(warehouse.occupancy) == [(1, day(2), 1, 0.1, NOW)]
    with pytest.raises(UnsafeWriteError):
        loading.full_load(TableReader(spark, f"file:{warehouse.folder}"), warehouse)


@pytest.mark.parametrize("is_staged", [False, True])
def test_interrupted_full_load_leaves_either_old_or_new_rows(
    spark, tmp_path, is_staged
):
    warehouse = make_warehouse(spark, tmp_path / "old", parcels=[parcel("old", 9)])
    source = TableReader(spark, write_tables(tmp_path / "new", parcels=[parcel("new")]))

    def truncate_and_crash(table, rows, sent=None, overwrite=StoredTable.overwrite):
        overwrite(table, rows.limit(0))
        raise SimulatedCrashError

    crash_on_overwrite = patch.object(StoredTable, "overwrite", truncate_and_crash)
    with (
        crash_on_overwrite if is_staged else stopping({warehouse.folder: 0})
    ), pytest.raises(SimulatedCrashError):
        loading.full_load(source, warehouse)
    assert collect_sorted_rows(warehouse.parcels, "tracking_number") == [
        ("new" if is_staged else "old",)
    ]


@pytest.mark.parametrize(
    ("spec", "column"), [(STAGED_PARCELS, "weight_kg"), (STAGED_ATTEMPTS, "site_id")]
)
def test_batch_with_missing_column_is_rejected_until_corrected(
    spark, tmp_path, spec, column
):
    batches = dict(
        staged_parcels=staged({2: [parcel("A", 2)]}),
        staged_attempts=staged({2: [attempt("A", 2, 1)]}),
    )
    warehouse = make_warehouse(spark, tmp_path, **batches)
    path = tmp_path / f"{spec.name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    for job in (loading.morning_load, cycle.run_days):
        with stopping({warehouse.folder: 0}), pytest.raises(
            SchemaError, match=f"{column} is missing"
        ):
            job(warehouse.source, warehouse)
    write_rows(path, spec, batches[spec.name])
    assert collect_sorted_rows(loading.morning_load(warehouse.source, warehouse)) == [
        (day(2), "LOADED", 1, 1, 0, 2)
    ]


def test_morning_load_quarantines_rejects_and_logs_batch(spark, tmp_path):
    # The weight with a unit suffix is a synthetic invalid value.
    batches = {
        2: [parcel("A", 2), parcel("late", 1), parcel("bad", 2, weight_kg="2 kg")],
        3: [parcel("B", 3)],
    }
    warehouse = make_warehouse(
        spark,
        tmp_path,
        parcels=[parcel("old", 1)],
        ingest_log=make_ingest_log_rows((1, "morning")),
        staged_parcels=staged(batches),
    )
    assert collect_sorted_rows(
        loading.morning_load(warehouse.source, warehouse, day(2), NOW)
    ) == [(day(2), "LOADED", 2, 0, 1, 2)]
    assert collect_sorted_rows(
        loading.morning_load(warehouse.source, warehouse, day(2))
    ) == [(day(2), "SKIPPED", 0, 0, 0, 0)]
    stored = collect_sorted_rows(
        warehouse.parcels, "tracking_number", "created_date", "created_at"
    )
    assert stored == [("A", day(2), NOW), ("late", day(1), NOW), ("old", day(1), None)]
    assert collect_sorted_rows(
        warehouse.read(PARCEL_FEED.rejects), "weight_kg", "failed_column"
    ) == [("2 kg", "weight_kg")]
    assert collect_sorted_rows(warehouse.ingest_log)[1:] == [
        (11, day(2), NOW, "morning", 2, "SUCCESS", None)
    ]


def test_rollback_requires_confirmation_and_is_noop_without_ingest_log(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, predictions=[prediction(1, 1, 0.5)])
    with pytest.raises(UnsafeWriteError):
        loading.rollback_batches(warehouse)
    loading.rollback_batches(warehouse, confirm=True)
    assert warehouse.predictions.count() == 1


@pytest.fixture
def evening(spark, tmp_path):
    return make_warehouse(
        spark,
        tmp_path,
        sites=[site(1, capacity=4), site(2)],
        delivery_attempts=[attempt("A", 2, 1), attempt("A", 2, 1), attempt("B", 3)],
        occupancy=[report(1, 1, 0.9), report(2, 2, 0.3), report(2, 3, 0.3)],
        predictions=[
            prediction(1, 2, 0.75),
            prediction(1, 2, 0.75, "v2", actual_fill_rate=0.1),
            prediction(2, 2, 0.5),
        ],
        ingest_log=make_ingest_log_rows((1, "morning"), (2, "morning")),
    )


def test_close_day_is_idempotent(evening):
    for now in (NOW, NOW + timedelta(hours=1)):
        assert closing.close_day(evening, now=now) == day(2)
        assert collect_sorted_rows(evening.occupancy, "site_id", "occupancy_date") == [
            (1, day(1)),
            (1, day(2)),
            (2, day(3)),
        ]
        assert collect_sorted_rows(evening.occupancy)[1] == (1, day(2), 2, 0.5, NOW)
        outcomes = collect_sorted_rows(
            evening.predictions,
            "site_id",
            "model_version",
            "actual_fill_rate",
            "prediction_error",
        )
        assert outcomes == [
            (1, "v1", 0.5, 0.25),
            (1, "v2", 0.1, None),
            (2, "v1", None, None),
        ]
        assert collect_sorted_rows(evening.ingest_log)[2:] == [
            (21, day(2), NOW, "evening", 1, "SUCCESS", None)
        ]


def test_close_day_clears_occupancy_without_site_deliveries_and_raises_without_attempts(
    evening,
):
    closing.close_day(evening, day(3))
    with pytest.raises(NoDataError, match="no delivery attempts"):
        closing.close_day(evening, day(1))
    assert collect_sorted_rows(evening.occupancy, "occupancy_date") == [
        (day(1),),
        (day(2),),
    ]


def test_daily_cycle_is_incremental_and_replays_after_rollback(spark, tmp_path):
    batches = {
        2: [attempt("A", 2, 1), attempt("B", 2, 1)],
        3: [attempt("C", 3, 1), attempt("late", 2, 1)],
    }
    warehouse = make_warehouse(
        spark,
        tmp_path,
        sites=[site(1, capacity=2)],
        occupancy=[report(1, 1, 0.25)],
        staged_attempts=staged(batches),
    )
    expected = [(day(2), 2, 1, 1, 1, 0.75, 0, 0), (day(3), 2, 1, 1, 1, 0.5, 1, 0)]
    assert collect_sorted_rows(cycle.run_days(warehouse.source, warehouse)) == expected
    assert cycle.run_days(warehouse.source, warehouse).isEmpty()
    loading.rollback_batches(warehouse, confirm=True)
    assert collect_sorted_rows(cycle.run_days(warehouse.source, warehouse)) == expected


@pytest.fixture
def forecasts(spark, tmp_path):
    stale = dict(actual_fill_rate=0.4, prediction_error=0.5)
    return make_warehouse(
        spark,
        tmp_path,
        sites=[site(1), site(2), site(3)],
        occupancy=[
            report(1, 1, 0.5),
            report(1, 2, 1.0),
            report(2, 2, 0.6),
            report(3, 2, 0.85),
        ],
        predictions=[
            prediction(1, 1, 0.5),
            prediction(1, 2, 0.9),
            prediction(2, 2, 0.9, **stale),
            prediction(3, 2, 0.85, actual_fill_rate=0.85),
            prediction(4, 2, 0.9, **stale),
        ],
    )


def get_stored_actuals(warehouse):
    return [
        row[-1]
        for row in collect_sorted_rows(
            warehouse.predictions, "site_id", "prediction_date", "actual_fill_rate"
        )
    ]


def test_backfill_preserves_stale_actuals_and_overwrite_updates_them(forecasts):
    assert collect_sorted_rows(actuals.backfill_actuals(forecasts)) == [
        (day(1), 1, 1),
        (day(2), 4, 4),
    ]
    assert get_stored_actuals(forecasts) == [0.5, 1.0, 0.4, 0.85, 0.4]
    assert collect_sorted_rows(
        actuals.overwrite_actuals(forecasts), "old_actual_fill_rate", "actual_fill_rate"
    ) == [(0.4, 0.6)]
    assert get_stored_actuals(forecasts) == [0.5, 1.0, 0.6, 0.85, 0.4]
    assert forecasts.predictions.filter("prediction_error IS NULL").isEmpty()

    files_before = sorted(forecasts.predictions.inputFiles())
    assert actuals.overwrite_actuals(forecasts).isEmpty()
    actuals.backfill_actuals(forecasts)
    assert sorted(forecasts.predictions.inputFiles()) == files_before


def test_evaluate_day_updates_actuals_for_that_day_only(spark, forecasts):
    [evaluation] = collect_sorted_rows(actuals.evaluate_day(forecasts))
    assert evaluation[0] == day(2)
    assert evaluation[1:] == pytest.approx(
        (3, 0.133333, 0.182574, 0.066667, 2, 1, 50, "good"), abs=1e-6
    )
    assert get_stored_actuals(forecasts) == [None, 1.0, 0.6, 0.85, 0.4]
    assert collect_sorted_rows(actuals.evaluate_day(forecasts, day(1)), "rating") == [
        ("excellent",)
    ]
    assert spark.read.parquet(f"{forecasts.folder}/evaluations.parquet").count() == 2
    with pytest.raises(NoDataError):
        actuals.evaluate_day(forecasts, day(3))


@pytest.fixture
def quiet_day(spark, tmp_path):
    """Return a warehouse where day 1 is closed with a report for site 1 only, day 2 is open and site 9 is unknown."""
    return make_warehouse(
        spark,
        tmp_path,
        sites=[site(1), site(2)],
        occupancy=[report(1, 1, 1.0)],
        predictions=[
            prediction(1, 1, 0.9),
            prediction(2, 1, 0.9),
            prediction(2, 2, 0.9),
            prediction(9, 1, 0.95),
        ],
        ingest_log=make_ingest_log_rows((1, "morning"), (1, "evening"), (2, "morning")),
    )


def test_settle_closed_days_resolves_alerts_for_closed_days_only(quiet_day):
    closed_day, open_day = collect_sorted_rows(actuals.settle_closed_days(quiet_day))
    assert closed_day == (day(1), "v1", 1, 2, 0, 1, 1, 0, pytest.approx(0.65))
    assert open_day == (day(2), "v1", 0, 0, 1, 0, 0, 1, None)
    assert collect_sorted_rows(
        open_alerts(quiet_day.predictions, quiet_day.sites), "prediction_date"
    ) == [(day(2),)]
    files_before = sorted(quiet_day.predictions.inputFiles())
    actuals.settle_closed_days(quiet_day)
    assert (
        get_stored_actuals(quiet_day) == [1.0, 0.0, None, 0.0]
        and sorted(quiet_day.predictions.inputFiles()) == files_before
    )


@pytest.mark.parametrize("job", [actuals.backfill_actuals, actuals.evaluate_day])
def test_missing_actuals_default_to_zero_only_with_closed_as_empty(quiet_day, job):
    job(quiet_day)
    assert get_stored_actuals(quiet_day) == [1.0, None, None, None]
    job(quiet_day, closed_as_empty=True)
    assert get_stored_actuals(quiet_day) == [1.0, 0.0, None, 0.0]


def test_error_alerts_respect_mae_threshold_and_are_persisted(spark, forecasts):
    assert collect_sorted_rows(
        reporting.record_error_alerts(forecasts, max_mae=0.05), "site_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        reporting.record_error_alerts(forecasts, max_mae=0.3), "site_id"
    ) == [(2,)]
    stored_alerts = spark.read.parquet(f"{forecasts.folder}/error_alerts.parquet")
    assert collect_sorted_rows(stored_alerts, "week_ending", "site_id") == [(day(2), 2)]


def test_gate_passes_at_threshold_and_records_failure_once(forecasts):
    for _ in range(2):
        decisions = reporting.gate_stored_versions(
            forecasts, {"equal": 0.025, "strict": 0.0249}
        )
        assert collect_sorted_rows(decisions, "environment", "decision") == [
            ("equal", "promote_model"),
            ("strict", "send_alert"),
        ]
    assert collect_sorted_rows(forecasts.read(GATE_ALERTS)) == [
        ("v1", "test_mean_squared", 0.025, 0.0249)
    ]


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_written_predictions_match_reference_sql_and_have_unique_ids(
    spark, data_dirs, data
):
    records = write_predictions(spark, data_dirs[data]).toArrow()
    assert_results_equal(
        records.drop_columns("prediction_id"),
        run_sql(data_dirs[data], plain_sql("new_prediction_records")),
    )
    assert len(set(records["prediction_id"].to_pylist()) - {None}) == records.num_rows


def test_write_predictions_is_idempotent(spark, data_dirs):
    warehouse = ScratchWarehouse(spark, data_dirs["awkward"], [PREDICTIONS])
    scores = warehouse.source.read(STAGED_SCORES)
    inserted_count = scoring.write_predictions(warehouse, scores).count()
    assert scoring.write_predictions(warehouse, scores).isEmpty()
    assert (
        warehouse.predictions.count() - warehouse.source.predictions.count()
        == inserted_count
        > 0
    )
    with pytest.raises(SchemaError, match="output_score"):
        scoring.write_predictions(warehouse, scores.drop("output_score"))


def test_alerts_are_sorted_by_fill_rate_descending_and_registered_as_view(
    spark, data_dirs
):
    monitoring.open_alerts(spark, data_dirs["medium"])
    for alerts in (
        spark.sql("SELECT * FROM open_alerts"),
        monitoring.current_alerts(spark, data_dirs["medium"]),
    ):
        rates = [row.predicted_fill_rate for row in alerts.collect()]
        assert len(rates) > 1 and rates == sorted(rates, reverse=True)


def test_quality_report_writes_all_sections_and_flags_empty_tables(
    spark, tmp_path, caplog
):
    source = TableReader(
        spark,
        write_tables(tmp_path / "in", sites=[site(site_id) for site_id in range(8)]),
    )
    reporting.write_quality_report(source, Warehouse(spark, tmp_path / "report"))
    assert {path.stem for path in (tmp_path / "report").glob("*.parquet")} == set(
        reporting.QUALITY_SECTIONS
    )
    assert spark.read.parquet(str(tmp_path / "report" / "samples.parquet")).count() == 5
    assert (
        "Table parcels is empty" in caplog.text
        and "Table sites is empty" not in caplog.text
    )


def test_quality_report_raises_on_missing_columns_and_type_mismatches(spark, tmp_path):
    source = TableReader(spark, write_tables(tmp_path))
    write_rows(
        tmp_path / "sites.parquet", TableSpec(SITES.name, columns(site_id=STRING)), []
    )
    with pytest.raises(
        SchemaError,
        match="site_id is string but should be bigint; site_name is missing",
    ):
        reporting.write_quality_report(source, Warehouse(spark, tmp_path / "report"))
