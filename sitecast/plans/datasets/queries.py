"""Queries on datasets for training and scoring."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecast.datasets import assembly, splits
from sitecast.datasets.assembly import LABEL
from sitecast.features.store import FeatureStore
from sitecast.features.views import HISTORICAL, SAME_DAY, TIME_COLUMN
from sitecast.functions.dates import utc_now
from sitecast.jobs.scoring import pending_days
from sitecast.settings import BASE, ENVIRONMENTS
from sitecast.sources.tables import TableReader
from sitecast.sources.warehouse import ScratchWarehouse


def training_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled site and day with the twenty features from the three same-day views."""
    tables = TableReader(spark, data_dir)
    return assembly.build_dataset(
        assembly.build_label_spine(tables.occupancy), tables, SAME_DAY
    )


def point_in_time_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each label to its site's latest historical features from a strictly earlier day to avoid label leakage."""
    tables = TableReader(spark, data_dir)
    labels = assembly.build_label_spine(tables.occupancy)
    return assembly.join_features_as_of(
        labels, HISTORICAL, HISTORICAL.compute(tables), strict=True
    )


def split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each environment's train, validation and test date ranges with their labelled row counts."""
    presets = {
        name: environment.split_days for name, environment in ENVIRONMENTS.items()
    }
    return splits.describe_splits(
        assembly.build_label_spine(TableReader(spark, data_dir).occupancy),
        presets,
        horizons=(0, 1),
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labels chronologically into disjoint train, validation and test sets for next-day forecasting."""
    split_days = replace(ENVIRONMENTS["prod"].split_days, horizon=1)
    labels = assembly.build_label_spine(TableReader(spark, data_dir).occupancy)
    return splits.split_by_time(labels, split_days).withColumnRenamed(
        TIME_COLUMN, "occupancy_date"
    )
