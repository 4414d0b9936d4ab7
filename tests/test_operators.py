"""Tests that compare the generic operators with brute-force implementations."""

import math
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit

from sitecast.functions.geo import EARTH_RADIUS_METRES, FlatGrid, Point, SphereGrid
from sitecast.operators.aggregates import greatest_per_key, with_salted_row_number
from sitecast.operators.asof import asof_join
from sitecast.operators.cell_sums import partial_sums_within_radius
from sitecast.operators.graph import find_reachable_nodes
from sitecast.operators.joins import lookup_join
from sitecast.operators.spatial import radius_join, sum_within_radius
from sitecast.session import small_frame
from tests.support.compare import collect_sorted_rows

POINT = Point("lat", "lon")
CENTRE = Point("centre_lat", "centre_lon")


def arc_metres(a, b):
    """Return the great-circle distance from the chord length, a formula independent of the code under test."""

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_METRES
        * math.asin(min(1.0, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def flat_km(a, b):
    return math.hypot(111 * (a[0] - b[0]), 64 * (a[1] - b[1]))


def scattered_points(rng, degrees):
    """Generate random points around both poles, the antimeridian, the origin and a mid-latitude city."""
    anchors = [
        (90.0, 0.0),
        (-90.0, 0.0),
        (0.0, 180.0),
        (66.0, -180.0),
        (0.0, 0.0),
        (52.5, 13.4),
        (-85.0, 179.0),
    ]
    points = list(anchors)
    for lat, lon in anchors * 25:
        lat = max(-90.0, min(90.0, lat + rng.uniform(-degrees, degrees)))
        lon_spread = min(180.0, degrees / max(math.cos(math.radians(lat)), 1e-9))
        points.append(
            (lat, (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180)
        )
    return points


@pytest.mark.parametrize(
    ("grid", "measure", "degrees"),
    [
        (SphereGrid(5), arc_metres, 0.0001),
        (SphereGrid(1000), arc_metres, 0.025),
        (SphereGrid(900_000), arc_metres, 20),
        (SphereGrid(15_000_000), arc_metres, 90),
        (FlatGrid(5), flat_km, 0.1),
    ],
)
def test_radius_join_matches_brute_force(spark, grid, measure, degrees):
    def to_indexed_df(locations):
        rows = [
            (index, *location)
            for index, location in enumerate([*locations, (999.0, 999.0)])
        ]
        return small_frame(spark, rows, "i int, lat double, lon double")

    rng = Random(7)
    points = scattered_points(rng, degrees)
    centres = scattered_points(rng, degrees)
    left = to_indexed_df(points)
    right = to_indexed_df(centres).toDF("j", *CENTRE)
    expected = [
        (i, j)
        for i, p in enumerate(points)
        for j, c in enumerate(centres)
        if measure(p, c) <= grid.radius
    ]
    assert len(expected) > len(points)
    assert (
        collect_sorted_rows(
            radius_join(left, POINT, right, CENTRE, grid, "distance"), "i", "j"
        )
        == expected
    )


def test_sum_within_radius_avoids_pairwise_join_on_duplicate_locations(spark):
    """A pairwise join of these inputs would require 100 billion comparisons."""
    points = spark.range(1_000_000).select(
        lit(10.0).alias("lat"), lit(10.0).alias("lon")
    )
    centres = spark.range(100_000).select(
        "id", lit(10.001).alias("centre_lat"), lit(10.0).alias("centre_lon")
    )
    sums = sum_within_radius(
        points, POINT, centres, CENTRE, SphereGrid(1000), {"total": lit(1)}
    )
    assert collect_sorted_rows(sums.groupBy("total").count()) == [(1_000_000, 100_000)]


def test_sum_within_radius_preaggregates_hot_location_near_dense_centres(spark):
    """A pairwise join of these inputs would require 100 billion comparisons."""
    points = spark.range(5_000_000).select(
        lit(10.0).alias("lat"), lit(10.0).alias("lon")
    )
    centres = spark.range(20_000).select(
        (10 + col("id") / 1e7).alias("centre_lat"), lit(10.0).alias("centre_lon")
    )
    sums = sum_within_radius(
        points, POINT, centres, CENTRE, SphereGrid(1000), {"total": lit(1)}
    )
    assert collect_sorted_rows(sums.groupBy("total").count()) == [(5_000_000, 20_000)]


def generate_point_cluster(rng, size, lat, lon, lon_spread=0.02):
    lats = np.minimum(lat + rng.uniform(-0.012, 0.012, size), 90)
    return np.column_stack(
        [lats, (lon + rng.uniform(-lon_spread, lon_spread, size) + 180) % 360 - 180]
    )


def compute_in_range_mask(centres, points, radius_metres):
    def to_unit_vectors(locations):
        lat, lon = np.radians(locations.T)
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    max_chord = 2 * math.sin(radius_metres / EARTH_RADIUS_METRES / 2)
    point_vectors = to_unit_vectors(points)
    return np.array(
        [
            np.linalg.norm(point_vectors - centre, axis=1) <= max_chord
            for centre in to_unit_vectors(centres)
        ]
    )


def test_sum_within_radius_matches_brute_force_on_dense_clusters(spark):
    rng = np.random.default_rng(1)
    clusters = [(52.5, 13.4), (-40.0, 180.0), (89.995, 0.0, 180)]
    points = np.vstack(
        [
            *(generate_point_cluster(rng, 9000, *cluster) for cluster in clusters),
            generate_point_cluster(rng, 40, 0, 0),
        ]
    )
    centres = np.vstack(
        [
            *(generate_point_cluster(rng, 500, *cluster) for cluster in clusters),
            generate_point_cluster(rng, 5, 0, 0),
        ]
    )
    weights = rng.integers(1, 9, len(points))
    days = rng.integers(0, 2, len(points))
    point_rows = zip(*points.T.tolist(), weights.tolist(), days.tolist(), strict=True)
    points_df = small_frame(
        spark, point_rows, "lat double, lon double, weight long, day int"
    )
    centre_rows = zip(range(len(centres)), *centres.T.tolist(), strict=True)
    centres_df = small_frame(
        spark, centre_rows, "id int, centre_lat double, centre_lon double"
    )

    sums = sum_within_radius(
        points_df,
        POINT,
        centres_df,
        CENTRE,
        SphereGrid(1000),
        {"total": col("weight")},
        by=["day"],
    )
    expected_totals = compute_in_range_mask(centres, points, 1000) @ np.column_stack(
        [weights * (days == day) for day in range(2)]
    )
    assert collect_sorted_rows(sums, "id", "day", "total") == [
        (*key, total) for key, total in np.ndenumerate(expected_totals) if total
    ]


def test_partial_sums_preaggregate_points_away_from_radius_boundary(spark):
    rng = np.random.default_rng(2)
    grid = SphereGrid(1000)
    points = small_frame(
        spark,
        generate_point_cluster(rng, 100_000, 0.0, 0.0).tolist(),
        "lat double, lon double",
    )
    centres = small_frame(
        spark, [(0.001, 0.001)], "centre_lat double, centre_lon double"
    )
    point_cells = points.withColumns({"_cell": grid.cell(POINT), "total": lit(1)})
    centre_cells = centres.withColumn("_cell", explode(grid.cells_in_reach(CENTRE)))
    partial_sums = partial_sums_within_radius(
        point_cells, POINT, centre_cells, CENTRE, grid, ["total"], [], fullest_cell=9000
    )
    row_count, in_range_count = partial_sums.agg(count("*"), F.sum("total")).first()
    assert in_range_count > 25_000 and row_count < in_range_count / 10


KEYS = st.none() | st.integers(1, 2)
TIMESTAMPS = st.none() | st.integers(0, 12).map(
    lambda step: datetime(2024, 7, 1) + timedelta(minutes=25 * step)
)


@pytest.mark.parametrize("slice_by", [None, "hour"])
@pytest.mark.parametrize("strict", [False, True])
@given(
    probes=st.lists(st.tuples(KEYS, TIMESTAMPS), min_size=30, max_size=40),
    history=st.lists(
        st.tuples(KEYS, TIMESTAMPS, st.none() | st.integers(0, 3)),
        min_size=15,
        max_size=25,
    ),
)
def test_asof_join_matches_brute_force(spark, strict, slice_by, probes, history):
    def find_latest_match(key, probe_ts):
        if key is None or probe_ts is None:
            return None, None
        key_history = [
            (ts, value)
            for history_key, ts, value in history
            if history_key == key and ts is not None
        ]
        candidates = [
            (ts, value)
            for ts, value in key_history
            if ts < probe_ts or (ts == probe_ts and not strict)
        ]
        return max(
            candidates,
            key=lambda row: (row[0], -1 if row[1] is None else row[1]),
            default=(None, None),
        )

    joined = asof_join(
        small_frame(spark, probes, "key int, moment timestamp_ntz"),
        small_frame(spark, history, "key int, since timestamp_ntz, value int"),
        ["key"],
        "moment",
        "since",
        strict=strict,
        slice_by=slice_by,
    )
    assert Counter(collect_sorted_rows(joined)) == Counter(
        (*probe, *find_latest_match(*probe)) for probe in probes
    )


def test_greatest_per_key_ranks_nulls_lowest_and_returns_values_from_one_row(spark):
    df = small_frame(
        spark,
        [(1, None, 9), (1, 2, None), (1, 1, 5), (2, None, None)],
        "key int, a int, b int",
    )
    assert collect_sorted_rows(greatest_per_key(df, ["key"], ["a", "b"])) == [
        (1, 2, None),
        (2, None, None),
    ]


def test_salted_row_numbers_are_consecutive_from_one_per_group(spark):
    df = spark.range(5000).withColumn("key", least(col("id") % 100, lit(3)))
    numbered = collect_sorted_rows(
        with_salted_row_number(df, ["key"], "id", "number"), "key", "number"
    )
    assert numbered == [
        (key, index + 1)
        for key, size in enumerate([50, 50, 50, 4850])
        for index in range(size)
    ]


def test_lookup_join_matches_keys_of_different_integer_types(spark):
    df = small_frame(spark, [(1,), (2,), (None,)], "key int")
    lookup = small_frame(
        spark, [(1, "a"), (2**40, "b"), (None, "c")], "key bigint, value string"
    )
    assert collect_sorted_rows(lookup_join(df, lookup, ["key"], "left")) == [
        (None, None),
        (1, "a"),
        (2, None),
    ]


def test_find_reachable_nodes_returns_minimum_depths_in_cyclic_graph(spark):
    edges = small_frame(
        spark,
        ["ab", "ab", "bc", "ca", "ac", "cd", "dd", "xa"],
        "node string, next_node string",
    )
    start_nodes = small_frame(
        spark, [(1, "a"), (2, "d"), (3, "z")], "search int, node string"
    )
    expected = [
        (1, "a", 0),
        (1, "b", 1),
        (1, "c", 1),
        (1, "d", 2),
        (2, "d", 0),
        (3, "z", 0),
    ]
    assert collect_sorted_rows(find_reachable_nodes(start_nodes, edges)) == expected
