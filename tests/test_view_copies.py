"""Publishing a new feature view version copies unchanged data without a shuffle and never copies stale data."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from sitecast.features.store import FeatureStore
from sitecast.features.views import GEOSPATIAL, HISTORICAL
from sitecast.settings import Deployment
from sitecast.sources.schemas import OCCUPANCY, SITES
from tests.support.compare import assert_results_equal
from tests.support.tables import (
    append_rows,
    make_df,
    parcel,
    report,
    site,
    make_warehouse,
)

REPORT_ROWS = [
    report(1, 1, 0.5),
    report(1, 1, 0.5),
    report(1, 2, 0.9),
    report(None, 2, 0.1),
    report(2, 2, 0.2),
]
PARCEL_ROWS = [
    parcel("A"),
    parcel("A"),
    parcel(None, 2),
    parcel("B", created_date=None),
    parcel("C", lat=None),
]


def publish(store, view, version, **parameters):
    store.publish(
        [view],
        Deployment(
            {view.name: version},
            allow_overwrite=True,
            parameters={view.name: parameters},
        ),
    )
    return store.read(view, version)


@pytest.mark.parametrize("reports", [REPORT_ROWS, []], ids=["odd", "empty"])
def test_second_version_is_written_without_shuffle(spark, tmp_path, reports):
    warehouse = make_warehouse(spark, tmp_path, occupancy=reports)
    store = FeatureStore(warehouse)
    publish(store, HISTORICAL, "1.0")
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        copied_df = publish(store, HISTORICAL, "1.1")
    (written_df,) = (
        call.args[0]._df
        for call in parquet_spy.call_args_list
        if "/1.1/" in call.args[1]
    )
    assert "Exchange" not in written_df._jdf.queryExecution().executedPlan().toString()
    assert_results_equal(copied_df, HISTORICAL.compute(warehouse))


def test_new_source_rows_appear_only_in_next_version(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, occupancy=REPORT_ROWS)
    store = FeatureStore(warehouse)
    initial_snapshot = publish(store, HISTORICAL, "1.0").toArrow()
    append_rows(warehouse, OCCUPANCY, report(1, 3, 0.7))
    assert_results_equal(
        publish(store, HISTORICAL, "1.1"), HISTORICAL.compute(warehouse)
    )
    assert_results_equal(store.read(HISTORICAL, "1.0"), initial_snapshot)


def test_publish_copies_only_unmodified_versions_with_same_definition(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, parcels=PARCEL_ROWS, sites=[site(1), site(2, lat=50.012)]
    )
    store = FeatureStore(warehouse)
    expected = publish(store, GEOSPATIAL, "1.0").toArrow()
    assert_results_equal(publish(store, GEOSPATIAL, "1.0"), expected)
    FeatureStore(warehouse).apply_site_changes(
        GEOSPATIAL, "1.0", make_df(spark, SITES, [site(3)])
    )
    assert_results_equal(publish(store, GEOSPATIAL, "1.1"), expected)
    assert (
        publish(store, GEOSPATIAL, "1.2", metres=2000).count() == 2 * expected.num_rows
    )
