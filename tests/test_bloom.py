"""Tests that Bloom filters have no false negatives and a low false positive rate."""

import pytest
from pyspark.sql.functions import col, concat, floor, lit, log2

from sitecast.operators.bloom import (
    KEYS_PER_BLOCK,
    build_filters,
    find_candidate_groups,
)
from sitecast.session import checkpoint, small_frame
from tests.support.compare import collect_sorted_rows

NUM_KEYS = 2**16


def make_keys_df(spark, start, stop):
    return spark.range(start, stop).select("id", concat(lit("P"), "id").alias("number"))


def build_checkpointed_filters(keys_df):
    return checkpoint(build_filters(keys_df, "group", ["number"]))


def get_candidate_groups(filters, probe_df):
    return [
        group
        for (group,) in collect_sorted_rows(
            find_candidate_groups(filters, "group", probe_df, ["number"])
        )
    ]


@pytest.fixture(scope="module")
def filters(spark):
    """Build filters for 16 groups of 1, 2, 4, ... keys, so the last group holds half of all keys."""
    return build_checkpointed_filters(
        make_keys_df(spark, 1, NUM_KEYS).withColumn("group", floor(log2("id")))
    )


def test_filter_size_scales_with_group_size(filters):
    expected = [(group, max(1, 2**group // KEYS_PER_BLOCK)) for group in range(16)]
    assert (
        collect_sorted_rows(filters.select("group", "n_blocks").distinct()) == expected
    )


def test_keys_match_only_their_own_groups(spark, filters):
    probe_df = small_frame(
        spark, [("P1",), ("P40",), ("P40",), ("P65535",)], "number string"
    )
    assert get_candidate_groups(filters, probe_df) == [0, 5, 15]


def test_no_false_negatives(spark):
    filters_df = build_checkpointed_filters(
        make_keys_df(spark, 0, NUM_KEYS).withColumn("group", col("id") % 500)
    )
    assert get_candidate_groups(filters_df, make_keys_df(spark, 7000, 7500)) == list(
        range(500)
    )


def test_false_positive_rate_is_low_at_full_capacity(spark, filters):
    assert (
        len(
            get_candidate_groups(
                filters, make_keys_df(spark, NUM_KEYS, NUM_KEYS + 10_000)
            )
        )
        <= 1
    )


def test_null_keys_match_and_empty_inputs_return_no_groups(spark, filters):
    keys_df = small_frame(
        spark, [(1, None), (2, ""), (None, "P1")], "group long, number string"
    )
    assert get_candidate_groups(
        build_checkpointed_filters(keys_df), keys_df.filter("group = 1")
    ) == [1]
    assert (
        get_candidate_groups(filters, keys_df.limit(0))
        == get_candidate_groups(build_checkpointed_filters(keys_df.limit(0)), keys_df)
        == []
    )


def test_returns_all_groups_when_keys_exceed_broadcast_limit(spark, filters):
    assert get_candidate_groups(
        filters, make_keys_df(spark, NUM_KEYS, 10**6)
    ) == list(range(16))
