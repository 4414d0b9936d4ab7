"""Value profiling returns exact counts and keeps the aggregation state per distinct value small."""

import re

from sitecast.quality.columns import value_profile
from sitecast.session import small_frame
from sitecast.sources.schemas import ATTEMPTS
from sitecast.sources.tables import TableReader
from tests.support.compare import collect_sorted_rows

SCHEMA = "name string, note string, weight double, amount bigint"


def test_partial_aggregate_uses_one_key_per_data_type_and_one_count(spark, data_dirs):
    attempts_df = TableReader(spark, data_dirs["awkward"]).attempts
    plan = value_profile(attempts_df)._jdf.queryExecution().executedPlan().toString()
    grouping_keys, agg_functions = re.findall(
        r"HashAggregate\(keys=\[(.*?)\], functions=\[(.*?)\]", plan
    )[-1]
    assert agg_functions == "partial_count(1)"
    assert grouping_keys.count("#") == 1 + len(
        {field.dataType for field in ATTEMPTS.schema}
    )
    assert plan.count("FileScan") == 1


def test_profile_handles_nulls_duplicates_empty_strings_nan_and_signed_zero(spark):
    nan = float("nan")
    rows = [
        ("a", "a", 0.0, None),
        ("a", "a", 0.0, None),
        ("", "A ", -0.0, None),
        (None, "𝄞", nan, None),
    ]
    rows += [("NULL", None, nan, None), (None, None, None, None)]
    assert collect_sorted_rows(value_profile(small_frame(spark, rows, SCHEMA))) == [
        ("amount", 6, 6, 0, None),
        ("name", 6, 2, 3, 6),
        ("note", 6, 2, 3, 5),
        ("weight", 6, 1, 2, None),
    ]


def test_profile_lists_every_column_of_empty_table(spark):
    assert collect_sorted_rows(value_profile(small_frame(spark, [], SCHEMA))) == [
        ("amount", 0, 0, 0, None),
        ("name", 0, 0, 0, 0),
        ("note", 0, 0, 0, 0),
        ("weight", 0, 0, 0, None),
    ]
