"""Tests for table storage, CSV I/O and the shared checkpoint directory."""

import shutil
from datetime import date, datetime
from itertools import product
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from sitecast.errors import SchemaError, SitecastError, UnsafeWriteError
from sitecast.jobs.reporting import export_csv
from sitecast.session import shared_folder, small_frame
from sitecast.sources.csv import read_csv, write_csv
from sitecast.sources.schemas import (
    BIGINT,
    DATE,
    PREDICTIONS,
    SITES,
    columns,
    daily_table,
)
from sitecast.sources.stored import StoredTable
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import Warehouse
from tests.support.compare import collect_sorted_rows
from tests.support.stops import SimulatedCrashError
from tests.support.tables import day, prediction, site, write_tables

COUNTS = daily_table(
    "counts", columns(key=BIGINT, on=DATE, total=BIGINT), ("key", "on"), "on"
)


def counts(spark, *rows):
    return small_frame(
        spark,
        [(key, day(day_number), total) for key, day_number, total in rows],
        COUNTS.schema,
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.table(COUNTS).overwrite(
        counts(spark, (1, 1, 10), (1, 2, 20), (2, 2, 21), (1, 3, 30))
    )
    return warehouse


def list_partition_files(warehouse, day_number):
    return sorted(
        Path(warehouse.path(COUNTS), f"on={day(day_number)}").glob("*.parquet")
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    original_files = list_partition_files(warehouse, 1)
    warehouse.table(COUNTS).upsert(counts(spark, (2, 2, 99), (1, 4, 40)))
    assert collect_sorted_rows(warehouse.read(COUNTS), "total") == [
        (10,),
        (20,),
        (30,),
        (40,),
        (99,),
    ]
    assert original_files and list_partition_files(warehouse, 1) == original_files
    assert not list(Path(warehouse.folder, "_staging", "counts").iterdir())


def test_table_with_cleared_partitions_is_readable_as_plain_parquet(spark, warehouse):
    warehouse.table(COUNTS).rewrite(
        counts(spark, (5, 2, 50)), days=[day(1), day(2), day(9)]
    )
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.path(COUNTS)), "on", "total"
    ) == [(day(2), 50), (day(3), 30)]


def test_rewrite_interrupted_after_delete_is_recovered_on_open(warehouse):
    def clear_partition_and_crash(table, _df):
        table.clear_days([day(2)])
        raise SimulatedCrashError

    table = warehouse.table(COUNTS)
    with patch.object(StoredTable, "put", clear_partition_and_crash), pytest.raises(
        SimulatedCrashError
    ):
        table.rewrite(
            table.read_days([day(2)]).selectExpr("key", "on", "total + 100 AS total")
        )
    no_recovery_warehouse = Warehouse(warehouse.spark, warehouse.folder, recover=False)
    assert collect_sorted_rows(no_recovery_warehouse.read(COUNTS), "total") == [
        (10,),
        (30,),
    ]
    assert collect_sorted_rows(warehouse.read(COUNTS), "total") == [
        (10,),
        (30,),
        (120,),
        (121,),
    ]


def test_append_ignores_task_output_from_uncommitted_job(spark, warehouse):
    # Simulate the files Hadoop's output committer leaves behind when a job fails before committing.
    stale_task_dir = Path(
        warehouse.path(COUNTS),
        "_temporary",
        "0",
        "task_202407010000_0001_m_000000",
        f"on={day(4)}",
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(list_partition_files(warehouse, 1)[0], stale_task_dir)
    warehouse.table(COUNTS).append(counts(spark, (1, 4, 10)))
    assert collect_sorted_rows(warehouse.read_days(COUNTS, [day(4)])) == [
        (1, day(4), 10)
    ]


def test_warehouse_supports_non_local_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./data", tmp_path.as_uri()
    )
    table = Warehouse(spark, "viewfs://tests/data/warehouse").table(COUNTS)
    table.overwrite(counts(spark, (1, 1, 10), (1, 2, 20), (1, 3, 30)))
    table.rewrite(counts(spark, (1, 2, 22)), days=[day(1)], batch_id=7)
    assert (collect_sorted_rows(table.read(), "total"), table.last_batch_id) == (
        [(22,), (30,)],
        7,
    )


def test_write_resolves_columns_by_name_and_casts_to_table_schema(spark, warehouse):
    table = warehouse.table(COUNTS)
    table.overwrite(
        small_frame(
            spark,
            [(7, "x", "2024-07-01", 1)],
            "total int, other string, on string, key int",
        )
    )
    assert collect_sorted_rows(table.read()) == [(1, day(1), 7)]
    with pytest.raises(SchemaError, match="lack total"):
        table.append(counts(spark).drop("total"))


def test_externally_written_table_cannot_be_overwritten(spark, tmp_path):
    external_warehouse = Warehouse(spark, write_tables(tmp_path, sites=[site(1)]))
    with pytest.raises(UnsafeWriteError):
        external_warehouse.table(SITES).truncate()
    assert external_warehouse.sites.count() == 1


def test_environments_share_core_tables_but_not_predictions(spark, tmp_path):
    source = TableReader(
        spark,
        write_tables(
            tmp_path / "in", sites=[site(1)], predictions=[prediction(1, 1, 0.5)]
        ),
    )
    dev, prod = (
        Warehouse(spark, tmp_path / name, tmp_path / "core") for name in ("dev", "prod")
    )
    for spec in (SITES, PREDICTIONS):
        dev.table(spec).overwrite(source.read(spec))
    assert (prod.sites.count(), prod.predictions.count(), dev.predictions.count()) == (
        1,
        0,
        1,
    )


# Synthetic strings for the CSV round-trip test.
EDGE_CASE_TEXTS = [
    None,
    "NULL",
    *(
        "".join(chars)
        for length in range(4)
        for chars in product(' ,"\\\r\n\0#', repeat=length)
    ),
]
TEXT = st.none() | st.text(
    st.sampled_from(' ,"\\\r\n\t#\x00﻿ Nx🚚') | st.characters(codec="utf-8")
)
DOUBLES = st.none() | st.floats(allow_nan=False)
TIMESTAMPS = st.none() | st.datetimes().map(lambda timestamp: timestamp.replace(fold=0))


@given(
    st.lists(
        st.tuples(TEXT, DOUBLES, st.none() | st.dates(), TIMESTAMPS, TEXT), min_size=40
    )
)
@example(
    [(text, 5e-324, date(1582, 10, 10), datetime.max, text) for text in EDGE_CASE_TEXTS]
)
@example([(None, None, None, None, None)])
@example([])
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    df = small_frame(
        spark,
        rows,
        "first string, number double, on date, at timestamp_ntz, last string",
    )
    path = str(tmp_path_factory.mktemp("csv") / "table")
    write_csv(df, path)
    assert sorted(
        map(repr, collect_sorted_rows(read_csv(spark, path, df.schema)))
    ) == sorted(map(repr, rows))


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    for name, sites in {"old": [site(1), site(2)], "new": [site(3)]}.items():
        reader = TableReader(spark, write_tables(tmp_path / name, sites=sites))
        export_csv(reader, str(tmp_path / "export"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "export" / "sites"), SITES.schema), "site_id"
    ) == [(3,)]

    (tmp_path / "other" / "sites").mkdir(parents=True)
    with pytest.raises(UnsafeWriteError):
        export_csv(reader, str(tmp_path / "other"))


def make_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_session_requires_and_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared/")
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
    with pytest.raises(SitecastError, match="spark.checkpoint.dir"):
        shared_folder(make_session("yarn", None))


def test_local_session_falls_back_to_temporary_checkpoint_dir(tmp_path):
    session = make_session("local[2]", None)
    with patch("tempfile.tempdir", str(tmp_path)):
        checkpoint_dir = shared_folder(session)
    assert Path(checkpoint_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
