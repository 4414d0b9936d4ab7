"""Tests for the physical plan properties that queries need to scale to large, skewed tables."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, when
from pyspark.sql.classic.dataframe import DataFrame

from sitecast.datasets.assembly import join_features
from sitecast.features.views import HISTORICAL, LEAK_FREE, TEMPORAL, FeatureSet
from sitecast.jobs.reporting import QUALITY_SECTIONS
from sitecast.monitoring.outcomes import with_outcome
from sitecast.network.destinations import sites_near_parcels
from sitecast.network.occupancy import occupancy_as_of
from sitecast.operators.joins import broadcast_if_small
from sitecast.plans.discovery import all_queries
from sitecast.quality import profiles
from sitecast.session import run_in_parallel
from sitecast.sources.schemas import DESTINATION, OCCUPANCY, SITE_LOCATION
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import ScratchWarehouse


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_queries_avoid_forced_broadcasts_cross_joins_python_udfs_and_unpartitioned_windows(
    cluster_like, data_dirs
):
    plans = []

    def with_plan_capture(action, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return action(self, *args, **kwargs)

        return wrapper

    with (
        patch.object(
            DataFrame,
            "checkpoint",
            with_plan_capture(DataFrame.checkpoint, lambda rows: rows),
        ),
        patch.object(
            DataFrameWriter,
            "parquet",
            with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
        ),
    ):
        queries = all_queries().values()
        plans += run_in_parallel(
            cluster_like,
            lambda query: get_physical_plan(query(cluster_like, data_dirs["awkward"])),
            queries,
        )

    assert len(plans) > 2 * len(queries)
    for plan in plans:
        assert not re.search(
            "BroadcastExchange|NestedLoop|Cartesian|EvalPython|InPandas|InArrow", plan
        ), plan
        assert not re.search(
            r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
        ), plan


def make_skewed_df(session):
    """Return a DataFrame in which a third of the rows share the same site and day."""
    is_hot_key = col("id") % 3 == 0
    return session.range(0, 90_000, 1, 8).select(
        "id",
        when(is_hot_key, 0).otherwise(col("id") % 1000).alias("site_id"),
        date_from_unix_date(when(is_hot_key, 0).otherwise(col("id") % 31)).alias("day"),
        (F.hash("id") / 2**31).alias("rate"),
    )


def to_occupancy_reports(rows):
    created_at = lit(None).cast("timestamp_ntz")
    columns = {
        "occupancy_date": col("day"),
        "fill_rate": col("rate"),
        "daily_deliveries": col("id"),
    }
    return rows.withColumns({**columns, "created_at": created_at})


def outcome_join(rows):
    predictions = rows.toDF(
        "prediction_id", "site_id", "prediction_date", "predicted_fill_rate"
    )
    return with_outcome(predictions, to_occupancy_reports(rows), "left")


def point_in_time_join(rows):
    return occupancy_as_of(rows, to_occupancy_reports(rows), "day")


def spatial_join(rows):
    coordinate = col("site_id") / 20
    parcels = rows.select("rate", "day", coordinate, coordinate).toDF(
        "tracking_number", "created_date", *DESTINATION
    )
    sites = (
        rows.select("site_id", coordinate, coordinate)
        .distinct()
        .toDF("site_id", *SITE_LOCATION)
    )
    return sites_near_parcels(parcels, sites)


def feature_joins(rows):
    feature_set = FeatureSet("history", (HISTORICAL, TEMPORAL))
    spine = rows.withColumnRenamed("day", "feature_date")
    return join_features(
        spine,
        feature_set,
        lambda view: view.build(to_occupancy_reports(rows), start=date.min),
    )


@pytest.mark.parametrize(
    "join", [outcome_join, point_in_time_join, spatial_join, feature_joins]
)
def test_skewed_join_key_is_split_across_tasks(cluster_like, join):
    cluster_like.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    # Scale the AQE size thresholds down so kilobytes of test data behave like gigabytes.
    cluster_like.conf.set("spark.sql.shuffle.partitions", "32")
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    joined = join(make_skewed_df(cluster_like))
    assert joined.toArrow().num_rows == 90_000
    assert get_physical_plan(joined).count("skew=true") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(cluster_like, data_dirs):
    queries = all_queries()
    occupancy_plan = get_physical_plan(
        queries["daily_occupancy"](cluster_like, data_dirs["small"])
    )
    assert "EqualTo(delivery_status,DELIVERED_TO_SITE)" in occupancy_plan
    assert (
        "ReadSchema: struct<attempt_date:date,delivery_status:string,site_id:bigint>"
        in occupancy_plan
    )
    history_plan = get_physical_plan(
        queries["historical_features"](cluster_like, data_dirs["small"])
    )
    assert "GreaterThanOrEqual(occupancy_date,2024-07-01)" in history_plan
    assert (history_plan.count("Exchange"), history_plan.count("Window [")) == (2, 1)


def test_quality_report_scans_delivery_attempts_three_times(spark, data_dirs):
    with patch.object(
        profiles, "checkpoint", wraps=profiles.checkpoint
    ) as checkpoint_spy:
        profile = profiles.Profile(TableReader(spark, data_dirs["small"])).stored()
    dfs = [call.args[0].select("*") for call in checkpoint_spy.call_args_list]
    dfs += [build(profile) for build in QUALITY_SECTIONS.values()]
    assert (
        sum(
            len(
                re.findall(
                    r"FileScan parquet \[[^]]*attempt_date", get_physical_plan(df)
                )
            )
            for df in dfs
        )
        == 3
    )


@pytest.mark.parametrize("view", [LEAK_FREE, TEMPORAL], ids=lambda view: view.name)
def test_single_day_features_prune_older_partitions_to_same_weekday(
    cluster_like, data_dirs, view
):
    warehouse = ScratchWarehouse(cluster_like, data_dirs["small"], [OCCUPANCY])
    plan = get_physical_plan(
        view.compute(warehouse, date(2024, 11, 4), date(2024, 11, 4))
    )
    partition_filters = re.findall(
        r"occupancy.parquet\], PartitionFilters: \[(.*?)\], PushedFilters", plan
    )
    assert partition_filters and all(
        re.search(r"dayofweek\(.*\) = 2|>= 2024-10-05", filters)
        for filters in partition_filters
    )


@pytest.mark.parametrize(
    ("row_count", "value", "is_broadcast"),
    [
        (1000, "id", True),
        (10**7, "id", False),
        (1000, "string(id)", True),
        (1000, "repeat(string(id), 100000)", False),
        (1000, "array(id)", False),
    ],
)
def test_broadcasts_only_dataframes_known_to_be_small(
    spark, row_count, value, is_broadcast
):
    df = spark.range(row_count).selectExpr(f"{value} AS value")
    assert (broadcast_if_small(df) is not df) == is_broadcast


def test_parcel_demand_does_not_shuffle_parcels_when_sites_are_broadcast(
    spark, cluster_like, data_dirs
):
    demand_query = all_queries()["daily_parcel_demand"]
    assert "hashpartitioning(_lat" in get_physical_plan(
        demand_query(cluster_like, data_dirs["small"])
    )
    assert not re.search(
        r"hashpartitioning\((_lat|_cell)",
        get_physical_plan(demand_query(spark, data_dirs["small"])),
    )
