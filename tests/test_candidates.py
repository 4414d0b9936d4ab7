"""Tests for spatial join candidates, which far outnumber requests and sites and must stream directly to the output."""

import re

import numpy as np
import pytest

from sitecast.functions.geo import CoarseFlatGrid, Point
from sitecast.operators.spatial import radius_join
from sitecast.session import checkpoint, small_frame
from tests.support.compare import collect_sorted_rows
from tests.support.tables import attempt, parcel, site


@pytest.mark.parametrize("few_centres", [False, True])
def test_coarse_grid_join_returns_each_pair_within_radius_once(spark, few_centres):
    coords = np.random.default_rng(5).uniform(-0.4, 0.4, (500, 2))
    points_df = small_frame(
        spark,
        ((i, *coord) for i, coord in enumerate(coords)),
        "i int, lat double, lon double",
    )
    centres_df = points_df.toDF("j", "y", "x")
    grid = CoarseFlatGrid(5)
    pairs_df = radius_join(
        points_df,
        Point("lat", "lon"),
        centres_df,
        Point("y", "x"),
        grid,
        "km",
        few_centres=few_centres,
    )
    distances_km = np.linalg.norm((coords[:, None] - coords) * (111, 64), axis=2)
    assert collect_sorted_rows(pairs_df, "i", "j") == list(
        map(tuple, np.argwhere(distances_km <= 5))
    )
