"""Rerunning a job after a crash at any write produces the same tables as a single clean run."""

import math
import shutil
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from sitecast.jobs import actuals, closing, cycle, loading, scoring, training
from sitecast.models.boosting import BoostingParams
from sitecast.quality.staging import FEEDS
from sitecast.session import run_in_parallel
from sitecast.sources.schemas import (
    ATTEMPTS,
    INGEST_LOG,
    OCCUPANCY,
    PARCELS,
    PREDICTIONS,
)
from sitecast.sources.warehouse import ScratchWarehouse
from sitecast.streaming.accuracy import ACCURACY_STREAM
from sitecast.streaming.attempts import ALERT_STREAM
from sitecast.streaming.status import STATUS_STREAM
from tests.support.compare import collect_sorted_rows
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
    write_tables,
)

FACT_TABLES = (PARCELS, ATTEMPTS, OCCUPANCY, PREDICTIONS, INGEST_LOG)
REJECT_TABLES = tuple(feed.rejects for feed in FEEDS)


def run_stream(stream, warehouse):
    stream.catch_up(warehouse.source, warehouse)


# Job name -> (job function, initial tables to copy, tables the job creates).
JOBS = {
    "daily cycle": (
        lambda w: cycle.run_days(w.source, w, now=NOW),
        FACT_TABLES,
        (cycle.CYCLE_DAYS, *REJECT_TABLES),
    ),
    "close open days": (lambda w: closing.close_open_days(w, NOW), FACT_TABLES[2:], ()),
    "rollback": (lambda w: loading.rollback_batches(w, confirm=True), FACT_TABLES, ()),
    "score backlog": (lambda w: scoring.score_backlog(w, now=NOW), [PREDICTIONS], ()),
    "overwrite actuals": (actuals.overwrite_actuals, [PREDICTIONS], ()),
    "settle closed days": (actuals.settle_closed_days, [PREDICTIONS], ()),
    "score pending": (
        lambda w: scoring.score_pending(w, model_version="trained", now=NOW),
        [PREDICTIONS],
        (),
    ),
    "status stream": (partial(run_stream, STATUS_STREAM), [], [STATUS_STREAM.target]),
    "alert stream": (partial(run_stream, ALERT_STREAM), [], [ALERT_STREAM.target]),
    "accuracy stream": (
        partial(run_stream, ACCURACY_STREAM),
        [PREDICTIONS],
        [ACCURACY_STREAM.target],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("restarts"),
        sites=[site(1, capacity=2), site(2, capacity=4)],
        parcels=[parcel("A", 1), parcel("B", 2)],
        delivery_attempts=[attempt("A", 2, 1), attempt("B", 2, 1), attempt("C", 3)],
        occupancy=[report(1, 1, 0.9), report(2, 2, 0.3), report(2, 3, 0.4)],
        predictions=[
            prediction(1, 1, 0.6),
            prediction(1, 2, 0.7),
            prediction(2, 2, 0.2, actual_fill_rate=0.1),
        ],
        ingest_log=make_ingest_log_rows((2, "morning"), (3, "morning")),
        staged_parcels=staged(
            {
                4: [
                    parcel("D", 4),
                    parcel("late", 2),
                    parcel("bad", 4, weight_kg="heavy"),
                ]
            }
        ),
        staged_attempts=staged(
            {4: [attempt("D", 4, 1), attempt("D", 4, 1), attempt("late", 2, 2)]}
        ),
    )


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    """Return a warehouse containing a saved model and its pinned feature views."""
    warehouse = ScratchWarehouse(spark, data_dir)
    training.train_on_range(
        warehouse, None, day(2), version="trained", boosting=BoostingParams(trees=1)
    )
    return warehouse


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash_at_any_write(spark, data_dir, trained, name):
    job, copied_tables, created_tables = JOBS[name]

    def create_warehouse(_=None):
        warehouse = ScratchWarehouse(spark, data_dir, copied_tables)
        for artifact_dir in ("models", "feature_views"):
            shutil.copytree(
                f"{trained.folder}/{artifact_dir}", f"{warehouse.folder}/{artifact_dir}"
            )
        return warehouse

    def snapshot_tables(warehouse):
        return {
            spec.name: collect_sorted_rows(warehouse.table(spec).read())
            for spec in (*copied_tables, *created_tables)
        }

    def run_until_crash(warehouse):
        with pytest.raises((SimulatedCrashError, StreamingQueryException)):
            job(warehouse)

    baseline = create_warehouse()
    initial_snapshot = snapshot_tables(baseline)
    with stopping({baseline.folder: math.inf}) as write_counters:
        job(baseline)
    expected = snapshot_tables(baseline)
    assert expected != initial_snapshot

    warehouses = run_in_parallel(
        spark, create_warehouse, range(next(write_counters[baseline.folder]))
    )
    with stopping(
        {
            warehouse.folder: write_index
            for write_index, warehouse in enumerate(warehouses)
        }
    ):
        run_in_parallel(spark, run_until_crash, warehouses)
    run_in_parallel(spark, job, [*warehouses, baseline])
    for write_index, actual in enumerate(
        run_in_parallel(spark, snapshot_tables, [*warehouses, baseline])
    ):
        assert actual == expected, f"after a stop at write {write_index}"
