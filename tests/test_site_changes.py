"""Incrementally applying site changes to a feature view gives the same result as a full rebuild."""

import math
from random import Random

import pytest

from sitecast.errors import SchemaError, VersionError
from sitecast.features.store import FeatureStore
from sitecast.features.views import DELIVERY_SUCCESS, GEOSPATIAL, HISTORICAL, LEAK_FREE
from sitecast.jobs.site_updates import update_sites
from sitecast.session import run_in_parallel
from sitecast.settings import Deployment
from sitecast.sources.schemas import OCCUPANCY, PARCELS, SITES
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import ScratchWarehouse
from tests.support.compare import assert_results_equal, collect_sorted_rows
from tests.support.stops import SimulatedCrashError, stopping
from tests.support.tables import (
    append_rows,
    attempt,
    make_df,
    parcel,
    report,
    site,
    make_warehouse,
    write_tables,
)

# Four pairs of co-located sites and one isolated site. Each location gets one parcel.
OLD_SITES = [site(site_id, lat=50 + site_id // 2) for site_id in range(9)]
NEW_SITES = [
    site(0, capacity=15),
    OLD_SITES[1],
    OLD_SITES[2],
    OLD_SITES[4],
    site(5, lat=53.0),
    *OLD_SITES[6:],
    site(9, lat=55.0),
]
PARCEL_ROWS = [
    parcel(f"P{lat_offset}", lat=50.0 + lat_offset) for lat_offset in range(6)
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path, sites=OLD_SITES, parcels=PARCEL_ROWS)


def published(spark, data_dir):
    warehouse = ScratchWarehouse(spark, data_dir)
    FeatureStore(warehouse).publish([GEOSPATIAL], Deployment())
    return warehouse


def apply_site_changes(warehouse, sites):
    return FeatureStore(warehouse).apply_site_changes(
        GEOSPATIAL, "1.0", make_df(warehouse.spark, SITES, sites)
    )


def test_site_changes_can_be_retried_or_reverted_after_crash_at_any_write(
    spark, data_dir
):
    def run_until_crash(warehouse):
        with pytest.raises(SimulatedCrashError):
            apply_site_changes(warehouse, NEW_SITES)

    def recover_and_verify(write_index):
        apply_site_changes(warehouses[write_index], site_lists[write_index % 2])
        assert_results_equal(
            FeatureStore(warehouses[write_index]).read(GEOSPATIAL, "1.0"),
            expected[write_index % 2],
        )

    baseline = published(spark, data_dir)
    site_lists = [NEW_SITES, OLD_SITES]
    expected = [
        GEOSPATIAL.build(baseline.parcels, make_df(spark, SITES, sites)).toArrow()
        for sites in site_lists
    ]
    with stopping({baseline.folder: math.inf}) as write_counters:
        apply_site_changes(baseline, NEW_SITES)
    warehouses = run_in_parallel(
        spark,
        lambda _: published(spark, data_dir),
        range(next(write_counters[baseline.folder])),
    )
    with stopping(
        {
            warehouse.folder: write_index
            for write_index, warehouse in enumerate(warehouses)
        }
    ):
        run_in_parallel(spark, run_until_crash, warehouses)
    run_in_parallel(spark, recover_and_verify, range(len(warehouses)))


def test_refresh_merges_site_changes_and_new_dates_together(spark, tmp_path):
    rng = Random(1)

    def sample_coordinates():
        return dict(
            lat=60 + rng.uniform(0, 0.05),
            lon=(rng.uniform(-0.05, 0.05) + 360) % 360 - 180,
        )

    sites = [
        site(site_id, rng.randint(0, 30), **sample_coordinates())
        for site_id in range(30)
    ]
    tables = dict(
        parcels=[parcel(f"P{i}", 1 + i % 3, **sample_coordinates()) for i in range(60)],
        delivery_attempts=[attempt(f"P{i}", 3) for i in range(60)],
        occupancy=[
            report(site_id, day_number, rng.random())
            for site_id in range(30)
            for day_number in (1, 2)
        ],
    )
    warehouse = make_warehouse(spark, tmp_path, sites=sites[3:], **tables)
    store = FeatureStore(warehouse)
    views = {GEOSPATIAL: {"metres": 1500}, DELIVERY_SUCCESS: {}, LEAK_FREE: {}}
    store.publish(
        views,
        Deployment(parameters={view.name: params for view, params in views.items()}),
    )

    updated_sites = [
        site(3, **sample_coordinates()),
        site(4, lat=999.0, lon=999.0),
        sites[5] | {"capacity": 99},
    ]
    warehouse.table(SITES).replace(
        make_df(spark, SITES, [*sites[:3], *updated_sites, *sites[6:-3]])
    )
    append_rows(
        warehouse,
        PARCELS,
        *(
            parcel(f"late {day_number}", day_number, **sample_coordinates())
            for day_number in (2, 4)
        ),
    )
    append_rows(warehouse, OCCUPANCY, report(0, 6, 0.5))
    assert set(store.refresh(dict.fromkeys(views, "1.0")).values()) == {"MERGED"}
    run_in_parallel(
        spark,
        lambda view: assert_results_equal(
            store.read(view, "1.0"), view.compute(warehouse, **views[view])
        ),
        views,
    )
    assert set(store.refresh(dict.fromkeys(views, "1.0")).values()) == {"CURRENT"}


def test_update_sites_replaces_sites_and_counts_changed_rows(spark, data_dir, tmp_path):
    warehouse = published(spark, data_dir)
    with pytest.raises(SchemaError, match="Site 1 is listed more than once"):
        update_sites(
            TableReader(
                spark,
                write_tables(tmp_path / "repeated", sites=[*NEW_SITES, OLD_SITES[1]]),
            ),
            warehouse,
        )
    summary_df = update_sites(
        TableReader(spark, write_tables(tmp_path / "new", sites=NEW_SITES)), warehouse
    )
    assert collect_sorted_rows(summary_df) == [(GEOSPATIAL.name, "1.0", 1, 6, 1)]
    store = FeatureStore(warehouse)
    assert_results_equal(store.read(GEOSPATIAL, "1.0"), GEOSPATIAL.compute(warehouse))
    store.publish([HISTORICAL], Deployment())
    with pytest.raises(VersionError, match="site by site"):
        store.apply_site_changes(HISTORICAL, "1.0", warehouse.sites)
