"""Tests that dataset assembly bounds the number of rows held by any single task."""

import re
from unittest.mock import patch

from sitecast.features import history
from sitecast.plans.datasets.queries import training_dataset


def test_views_are_shuffled_before_aggregating_wide_rows(spark, data_dirs):
    plan = (
        training_dataset(spark, data_dirs["awkward"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(
        r"partial_max\(daily_deliveries.*\n.*Exchange hashpartitioning\(site_id\S+ feature_date",
        plan,
    )


def test_sort_partition_count_scales_with_report_count(spark):
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    reports_df = spark.range(100 * num_partitions).selectExpr(
        "id AS site_id",
        "DATE '2024-07-01' AS occupancy_date",
        "1 AS daily_deliveries",
        "0.5D AS fill_rate",
        "CAST(NULL AS timestamp_ntz) AS created_at",
    )
    with patch.object(history, "_REPORTS_PER_TASK", 100):
        assert (
            history.reported_day_features(reports_df).rdd.getNumPartitions()
            == num_partitions
        )
