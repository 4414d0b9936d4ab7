"""Aggregation helpers that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

NUM_SALT_BUCKETS = 1024
"""Number of salt buckets used to split a group that would otherwise form a single window partition."""


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with its greatest tuple of ``order_cols``, with nulls sorting lowest.

    Uses an aggregate rather than a window, so partial aggregation reduces hot keys before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("_greatest"))
        .select(*keys, "_greatest.*")
    )


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with its least tuple of ``order_cols``. See :func:`greatest_per_key`."""
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*order_cols)).alias("_least"))
        .select(*keys, "_least.*")
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``totals`` to every row, using a scalar subquery instead of a join."""
    totals_struct = totals.select(struct(*totals.columns)).scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")


def salt(*columns: str) -> Column:
    """Hash ``columns`` to a salt in ``[0, NUM_SALT_BUCKETS)`` that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(NUM_SALT_BUCKETS))


def with_salted_row_number(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in an arbitrary but deterministic order, using salting to avoid skew.

    ``id_col`` must be unique within a group. Each salt bucket is numbered independently and then offset by
    the total row count of the preceding buckets.
    """
    salted_keys = [*keys, "_salt"]
    salted = df.withColumn("_salt", salt(id_col))
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_salt")
    ) - col("count")
    offsets = (
        salted.groupBy(*salted_keys)
        .count()
        .select(*salted_keys, bucket_offset.alias("_offset"))
    )
    row_number = F.row_number().over(Window.partitionBy(*salted_keys).orderBy(id_col))
    return salted.join(offsets, salted_keys).select(
        *df.columns, (col("_offset") + row_number).alias(output_col)
    )
