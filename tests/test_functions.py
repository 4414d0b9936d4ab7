from datetime import date

import pytest
from pyspark.sql.functions import array, col

from sitecast.functions import dates, metrics, parsing
from sitecast.functions.geo import FlatGrid, Point, SphereGrid
from sitecast.session import small_frame
from sitecast.settings import SplitDays


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = small_frame(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


# The malformed strings in these cases are synthetic test data.
@pytest.mark.parametrize(
    ("parser", "accepted", "rejected"),
    [
        (
            parsing.whole_number,
            {"-7": -7, "007": 7, "9" * 18: 10**18 - 1},
            ["9" * 19, "+1", "1.0", "1\n", " 1", "٣"],
        ),
        (
            parsing.decimal_number,
            {"-0.50": -0.5, "3": 3.0},
            ["1.", ".5", "1,5", "1e3", "NaN", "2 kg", ""],
        ),
        (
            parsing.iso_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "0001-01-01": date.min,
                "1582-10-10": date(1582, 10, 10),
            },
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1-5",
                "2024-01-05 ",
                "2024-01",
                "05.01.2024",
            ],
        ),
        (
            parsing.clock_time,
            {"00:00": "00:00", "23:59": "23:59"},
            ["24:00", "9:30", "12:60", "12:00\n"],
        ),
        (parsing.make_text_parser(2), {"": "", "🚚🚚": "🚚🚚"}, ["abc", "ab "]),
        (
            parsing.version_numbers,
            {"1.10": [1, 10], "7": [7]},
            ["1..2", "1.", "v1", "1.0123456789", "draft"],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(
    spark, parser, accepted, rejected
):
    parsed = apply_column_function(spark, parser, [*accepted, *rejected, None])
    assert parsed == [*accepted.values()] + [None] * (len(rejected) + 1)


def test_calendar_features_flag_weekends_and_leap_year_month_end(spark):
    def build_feature_array(date_col):
        features = dates.calendar_features(date_col)
        return array(
            features["day_of_week"], features["is_weekend"], features["is_month_end"]
        )

    days = [date(2024, 1, 6), date(2024, 1, 7), date(2024, 2, 26), date(2024, 2, 27)]
    assert apply_column_function(spark, build_feature_array, days, "date") == [
        [7, 1, 0],
        [1, 1, 0],
        [2, 0, 0],
        [3, 0, 1],
    ]


def test_distances_match_known_values(spark):
    pairs = [
        (52.5, 13.4, 52.508, 13.4),
        (0.0, 179.5, 0.0, -179.5),
        (90.0, 0.0, -90.0, 0.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    df = small_frame(spark, pairs, "a double, b double, c double, d double")
    endpoints = Point("a", "b"), Point("c", "d")
    spherical_m, planar_km = zip(
        *df.select(
            SphereGrid(1).distance(*endpoints), FlatGrid(1).distance(*endpoints)
        ).collect(),
        strict=True,
    )
    assert spherical_m == pytest.approx(
        [889.559, 111_194.927, 20_015_086.796, 0], abs=1e-3
    )
    assert planar_km == pytest.approx([0.888, 359 * 64, 180 * 111, 0])


def test_histogram_assigns_boundary_values_to_upper_bin(spark):
    values = [0.0, 1.0, 1.5, 2.0, 9.0, 9.0, None]
    assert apply_column_function(
        spark, lambda value: metrics.histogram(value, [1, 2]), values, "double"
    ) == [[1, 2, 3]]


def test_population_stability_index_uses_smoothed_proportions(spark):
    cases = [[[4, 4], [4, 4]], [[0, 0], [0, 0]], [[1, 0], [0, 1]]]
    actual = apply_column_function(
        spark,
        lambda pair: metrics.population_stability_index(pair[0], pair[1]),
        cases,
        "array<array<bigint>>",
    )
    assert actual == pytest.approx([0, 0, 1.0986123])


def test_accuracy_rating_changes_exactly_at_thresholds(spark):
    ratings = apply_column_function(
        spark, metrics.accuracy_rating, [0.0999, 0.1, 0.1999, 0.2], "double"
    )
    assert ratings == ["excellent", "good", "good", "retrain"]


@pytest.mark.parametrize(
    ("horizon", "expected"),
    [
        (0, ["07-30", "09-28", "09-28", "10-13", "10-13", "10-28"]),
        (1, ["07-27", "09-25", "09-26", "10-11", "10-12", "10-27"]),
    ],
)
def test_split_boundaries_overlap_only_with_zero_horizon(horizon, expected):
    periods = SplitDays(60, 15, 15, horizon).periods.values()
    assert [
        f"{day:%m-%d}" for period in periods for day in period.dates(date(2024, 10, 28))
    ] == expected


def test_rejects_negative_split_lengths():
    with pytest.raises(ValueError, match="negative"):
        SplitDays(horizon=-1)
