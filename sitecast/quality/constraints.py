"""Checks for the declared unique and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sitecast.sources.schemas import (
    ATTEMPTS,
    INGEST_LOG,
    OCCUPANCY,
    PARCELS,
    PREDICTIONS,
    SITES,
)
from sitecast.sources.tables import TableReader

UNIQUE_KEYS = {
    "sites_key": (SITES, SITES.key),
    "parcels_key": (PARCELS, PARCELS.key),
    "attempts_key": (ATTEMPTS, ATTEMPTS.key),
    "occupancy_key": (OCCUPANCY, OCCUPANCY.key),
    "predictions_id": (PREDICTIONS, ("prediction_id",)),
    "predictions_key": (PREDICTIONS, PREDICTIONS.key),
    "log_key": (INGEST_LOG, INGEST_LOG.key),
}

FOREIGN_KEYS = {
    "attempts_parcel": (ATTEMPTS, "tracking_number", PARCELS),
    "attempts_site": (ATTEMPTS, "site_id", SITES),
    "occupancy_site": (OCCUPANCY, "site_id", SITES),
    "predictions_site": (PREDICTIONS, "site_id", SITES),
}


def check_constraints(tables: TableReader) -> DataFrame:
    """Return one row per declared constraint, with the number of rows checked and violations found."""
    results = {
        name: count_duplicates(tables.read(spec), key_cols)
        for name, (spec, key_cols) in UNIQUE_KEYS.items()
    }
    for name, (child, foreign_key, parent) in FOREIGN_KEYS.items():
        results[name] = count_orphans(
            tables.read(child), foreign_key, tables.read(parent)
        )
    check_dfs = (
        result_df.select(lit(name).alias("check_name"), "*")
        for name, result_df in results.items()
    )
    return reduce(DataFrame.unionByName, check_dfs).withColumn(
        "passed", col("violations") == 0
    )


def count_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count duplicate rows by key, excluding the first occurrence of each key."""
    return _tally(df.groupBy(*key_cols).count(), col("count") - 1)


def count_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Count rows whose non-null foreign key has no parent. Aggregates before joining to avoid skew from hot keys."""
    parent_keys_df = (
        parent_df.select(foreign_key).distinct().withColumn("is_known", lit(True))
    )
    key_counts_df = (
        child_df.groupBy(foreign_key).count().join(parent_keys_df, foreign_key, "left")
    )
    return _tally(
        key_counts_df,
        when(col(foreign_key).isNotNull() & col("is_known").isNull(), col("count")),
    )


def _tally(key_counts_df: DataFrame, violations: Column) -> DataFrame:
    return key_counts_df.agg(
        F.sum("count").alias("checked_rows"), F.sum(violations).alias("violations")
    ).fillna(0)
