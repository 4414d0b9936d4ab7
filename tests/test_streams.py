"""Streaming results match batch results regardless of input order, micro-batch boundaries or restarts."""

import os
import time
from pathlib import Path
from random import Random

import pytest

from sitecast.errors import UnsafeWriteError
from sitecast.session import run_in_parallel, small_frame
from sitecast.sources.schemas import PREDICTIONS
from sitecast.streaming.accuracy import ACCURACY_STREAM
from sitecast.streaming.attempts import ALERT_STREAM, EVENT_STREAM, OCCUPANCY_STREAM
from sitecast.streaming.demand import DEMAND_STREAM
from sitecast.streaming.status import PARCEL_STATUS, STATUS_STREAM
from tests.support.compare import collect_sorted_rows
from tests.support.stops import SimulatedCrashError, stopping, unreadable
from tests.support.tables import (
    at,
    attempt,
    day,
    prediction,
    report,
    site,
    make_warehouse,
)

STREAMS = {
    "stream_attempt_ingest": EVENT_STREAM,
    "stream_daily_occupancy": OCCUPANCY_STREAM,
    "stream_parcel_status": STATUS_STREAM,
    "stream_capacity_alerts": ALERT_STREAM,
    "stream_parcel_demand": DEMAND_STREAM,
    "stream_prediction_accuracy": ACCURACY_STREAM,
}


def process_batch(stream, warehouse, batch_id, *rows):
    """Apply the rows directly as one micro-batch and return the stream's result."""
    values = [[row.get(name) for name in stream.source.columns] for row in rows]
    stream.apply_batch(
        warehouse, small_frame(warehouse.spark, values, stream.source.schema), batch_id
    )
    return stream.result(warehouse)


def test_alert_is_raised_above_threshold_and_updated_by_late_data(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, sites=[site(1, capacity=20)])

    def process_alert_batch(batch_id, count, attempt_time):
        alerts_df = process_batch(
            ALERT_STREAM,
            warehouse,
            batch_id,
            *[attempt("A", 1, 1, attempt_time=attempt_time)] * count,
        )
        return collect_sorted_rows(
            alerts_df, "alert_time", "full_time", "daily_deliveries"
        )

    assert process_alert_batch(0, 17, "10:00") == []
    assert process_alert_batch(1, 1, "16:00") == [("16:00", None, 18)]
    assert process_alert_batch(2, 2, "08:00") == [("10:00", "16:00", 20)]


def test_out_of_order_attempts_keep_one_row_with_latest_status(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    process_batch(STATUS_STREAM, warehouse, 0, attempt("A", 3, 7, attempt_number=3))
    status_df = process_batch(STATUS_STREAM, warehouse, 1, attempt("A", 1))
    assert collect_sorted_rows(status_df) == [
        ("A", day(3), 3, "DELIVERED_TO_SITE", 7, 2, day(1))
    ]
    with pytest.raises(UnsafeWriteError, match="ahead of its stream"):
        process_batch(STATUS_STREAM, warehouse, 0, attempt("A", 1))


def test_single_row_batch_is_upserted_immediately_and_rewrites_one_bucket(
    spark, tmp_path
):
    warehouse = make_warehouse(spark, tmp_path)
    table_path = Path(warehouse.path(PARCEL_STATUS))
    process_batch(STATUS_STREAM, warehouse, 0, *(attempt(f"P{i}") for i in range(100)))
    original_files = set(table_path.rglob("*.parquet"))
    for batch_id in (1, 1, 2):
        process_batch(STATUS_STREAM, warehouse, batch_id, attempt("P0", 1 + batch_id))
        statuses = collect_sorted_rows(
            spark.read.parquet(str(table_path)),
            "tracking_number",
            "attempt_date",
            "rows_seen",
        )
        assert (
            statuses[:2] == [("P0", day(1 + batch_id), 1 + batch_id), ("P1", day(1), 1)]
            and len(statuses) == 100
        )
    assert (
        len(original_files),
        len(original_files - set(table_path.rglob("*.parquet"))),
    ) == (PARCEL_STATUS.buckets, 1)


def test_status_batch_prunes_partitions_without_matching_parcels(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    process_batch(
        STATUS_STREAM, warehouse, 0, *(attempt(f"P{i}", 1 + i % 3) for i in range(300))
    )
    partition_dirs = {
        day_number: f"{warehouse.path(PARCEL_STATUS)}/first_attempt_date={day(day_number)}"
        for day_number in (1, 2, 3)
    }
    with unreadable(*partition_dirs.values()):
        process_batch(
            STATUS_STREAM, warehouse, 1, *(attempt(f"N{i}", 4) for i in range(100))
        )
    with unreadable(partition_dirs[1], partition_dirs[3]):
        status_df = process_batch(STATUS_STREAM, warehouse, 2, attempt("P1", 5))
    assert status_df.count() == 400
    assert collect_sorted_rows(status_df.filter("rows_seen > 1")) == [
        ("P1", day(5), 1, "ATTEMPTED", None, 2, day(2))
    ]


def test_status_batch_matches_existing_rows_and_backfills_missing_filters(
    spark, tmp_path
):
    warehouse = make_warehouse(spark, tmp_path)
    rows = [
        (key, day(day_number), 1, "ATTEMPTED", None, 1, day(day_number))
        for key, day_number in (("A", 1), ("B", 2))
    ]
    warehouse.table(PARCEL_STATUS).overwrite(
        small_frame(spark, rows, PARCEL_STATUS.schema)
    )
    process_batch(STATUS_STREAM, warehouse, 0, attempt("A", 3))
    with unreadable(f"{warehouse.path(PARCEL_STATUS)}/first_attempt_date={day(1)}"):
        status_df = process_batch(
            STATUS_STREAM,
            warehouse,
            1,
            attempt("B", 4),
            *(attempt(f"N{i}", 4) for i in range(50)),
        )
    assert collect_sorted_rows(status_df, "tracking_number", "rows_seen")[:3] == [
        ("A", 2),
        ("B", 2),
        ("N0", 1),
    ]


def test_status_lookup_finds_all_parcels_after_crash_at_any_write(spark, tmp_path):
    batch_rows = [attempt("A", 1), attempt("B", 3), attempt("C", 2)]

    def seed_warehouse(run_id):
        warehouse = make_warehouse(spark, tmp_path / str(run_id))
        process_batch(STATUS_STREAM, warehouse, 0, attempt("A", 2), attempt("B", 2))
        return warehouse

    def resume_stream(warehouse):
        process_batch(STATUS_STREAM, warehouse, 1, *batch_rows)
        status_df = process_batch(
            STATUS_STREAM,
            warehouse,
            2,
            *(attempt(tracking_number, 4) for tracking_number in "ABC"),
        )
        return collect_sorted_rows(
            status_df, "tracking_number", "rows_seen", "first_attempt_date"
        )

    def run_until_crash(warehouse):
        with pytest.raises(SimulatedCrashError):
            process_batch(STATUS_STREAM, warehouse, 1, *batch_rows)

    baseline = seed_warehouse("whole")
    with stopping({baseline.folder: float("inf")}) as write_counters:
        process_batch(STATUS_STREAM, baseline, 1, *batch_rows)
    warehouses = run_in_parallel(
        spark, seed_warehouse, range(next(write_counters[baseline.folder]))
    )
    with stopping(
        {
            warehouse.folder: write_index
            for write_index, warehouse in enumerate(warehouses)
        }
    ):
        run_in_parallel(spark, run_until_crash, warehouses)
    expected = [("A", 3, day(1)), ("B", 3, day(2)), ("C", 2, day(2))]
    assert len(warehouses) > 4 and run_in_parallel(
        spark, resume_stream, warehouses
    ) == [expected] * len(warehouses)


def test_accuracy_stream_applies_corrections_and_ignores_stale_reports(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, predictions=[prediction(1, 1, 1.0, actual_fill_rate=0.1)]
    )
    reports = [
        report(1, 1, 0.5, created_at=at(2)),
        report(1, 1, 0.25, created_at=at(3)),
        report(1, 1, 0.9),
    ]
    for batch_id, (row, expected_rate) in enumerate(
        zip(reports, [0.5, 0.25, 0.25], strict=True)
    ):
        assert collect_sorted_rows(
            process_batch(ACCURACY_STREAM, warehouse, batch_id, row), "mae"
        ) == [(1 - expected_rate,)]
        assert collect_sorted_rows(
            warehouse.predictions, "actual_fill_rate", "prediction_error"
        ) == [(expected_rate, 1 - expected_rate)]
