"""Tests that features match hand-computed values and that forecast features have no same-day data leakage."""

import pytest
from pyspark.sql import functions as F

from sitecast.datasets.assembly import build_dataset, build_scoring_spine
from sitecast.features import views
from sitecast.sources.tables import TableReader
from tests.support.awkward import generate_edge_case_rows
from tests.support.compare import assert_results_equal, collect_sorted_rows
from tests.support.tables import at, day, parcel, report, site, write_tables


def collect_columns(df):
    return df.orderBy("site_id", "feature_date").toArrow().to_pydict()


@pytest.fixture
def one_site(spark, tmp_path):
    """Return a reader for four reports with a date gap, a superseded day 2 report and one before the history start."""
    reports = [
        report(1, 0, 9.0),
        report(1, 1, 0.5),
        report(1, 2, 0.8),
        report(1, 5, 1.0),
        report(1, 6, 0.2),
    ]
    superseded_report = report(1, 2, 3.0, created_at=at(2, 20))
    return TableReader(
        spark,
        write_tables(
            tmp_path, sites=[site(1)], occupancy=[*reports, superseded_report]
        ),
    )


def test_historical_windows_are_row_based_and_include_current_day(one_site):
    actual = collect_columns(views.HISTORICAL.compute(one_site))
    assert actual["fill_rate_7d_avg"] == pytest.approx(
        [0.5, 0.65, 0.766667, 0.625], abs=1e-6
    )
    assert actual["fill_rate_7d_stddev"] == pytest.approx(
        [None, 0.212132, 0.251661, 0.35], abs=1e-6
    )
    assert actual["fill_rate_1d_change"] == pytest.approx([None, 0.3, 0.2, -0.8])
    assert actual["is_high_capacity"] == [0, 0, 1, 1]
    assert actual["is_over_capacity"] == [0, 0, 0, 1]


def test_leak_free_windows_use_calendar_days_and_exclude_current_day(one_site):
    actual = collect_columns(views.LEAK_FREE.compute(one_site))
    assert actual["feature_date"] == [day(day_number) for day_number in range(1, 8)]
    assert actual["prev_deliveries"] == [None, 5, 8, 0, 0, 10, 2]
    assert actual["fill_rate_7d_avg"] == pytest.approx(
        [None, 0.5, 1.3 / 2, 1.3 / 3, 1.3 / 4, 2.3 / 5, 2.5 / 6]
    )
    assert actual["fill_rate_1d_change"] == pytest.approx(
        [None, None, 0.3, -0.8, 0, 1, -0.8]
    )
    assert actual["is_high_capacity"] == [0, 0, 1, 0, 0, 1, 0]


@pytest.mark.parametrize(
    "view",
    [views.HISTORICAL, views.TEMPORAL, views.LEAK_FREE],
    ids=lambda view: view.name,
)
def test_stddev_is_exactly_zero_for_constant_fill_rate(spark, tmp_path, view):
    occupancy = [report(1, day_number, 0.1 + 0.2) for day_number in range(1, 60)]
    actual = collect_columns(
        view.compute(
            TableReader(
                spark, write_tables(tmp_path, sites=[site(1)], occupancy=occupancy)
            )
        )
    )
    assert {
        value for column in actual if "stddev" in column for value in actual[column]
    } - {None} == {0.0}


def test_parcel_counts_for_all_nearby_sites_and_own_capacity_is_excluded(
    spark, tmp_path
):
    sites = [site(1, 10, lat=52.5), site(2, 20, lat=52.508), site(3, 30, lat=52.6)]
    parcels = [parcel("between", lat=52.504), parcel("remote", lat=52.6)]
    actual = collect_columns(
        views.GEOSPATIAL.compute(
            TableReader(spark, write_tables(tmp_path, sites=sites, parcels=parcels))
        )
    )
    assert actual["num_nearby_competing_sites"] == [1, 1, 0]
    assert actual["total_nearby_site_capacity"] == [20, 10, 0]
    assert actual["daily_parcel_demand"] == [1, 1, 1]
    assert actual["demand_capacity_ratio"] == pytest.approx([0.05, 0.1, 1e9])


def test_forecast_features_do_not_leak_same_day_or_future_occupancy(spark, tmp_path):
    rows_by_table = generate_edge_case_rows(seed=2)
    cutoff = day(85)
    past_rows = [
        row for row in rows_by_table["occupancy"] if row["occupancy_date"] < cutoff
    ]
    perturbed_rows = [
        row | dict(fill_rate=7.0, daily_deliveries=999)
        for row in rows_by_table["occupancy"]
        if row not in past_rows
    ]

    def build_features(folder_name, occupancy, feature_set=views.FORECAST):
        tables = TableReader(
            spark,
            write_tables(
                tmp_path / folder_name, **rows_by_table | dict(occupancy=occupancy)
            ),
        )
        return build_dataset(
            build_scoring_spine(tables.sites, [day(71), cutoff]),
            tables,
            feature_set,
            last=cutoff,
        )

    expected = build_features("original", rows_by_table["occupancy"]).toArrow()
    assert_results_equal(
        build_features("distorted", past_rows + perturbed_rows), expected
    )
    assert_results_equal(build_features("morning", past_rows), expected)
    leaked_df = build_features("leaky", past_rows + perturbed_rows, views.SAME_DAY).agg(
        F.max("daily_deliveries")
    )
    assert collect_sorted_rows(leaked_df) == [(999,)]
