"""Equi-joins that support AQE skew handling, and size-checked broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

MAX_BROADCAST_BYTES = 64 * 2**20

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` that was just aggregated by the same ``keys``.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a
    shuffle. A plain join would run in the same stage as the lookup's aggregation, leaving a hot key in a
    single task. Adding a hash of the keys as an extra join key forces a separate shuffle of the lookup.
    Spark still broadcasts a small lookup, and ``df`` is shuffled only once across a chain of these joins.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    cast_keys = (col(aliases[key]).try_cast(df.schema[key].dataType) for key in keys)
    condition = [
        *(col(key) == col(aliases[key]) for key in keys),
        xxhash64(*keys) == xxhash64(*cast_keys),
    ]
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def can_broadcast(
    df: DataFrame, row_count: int, string_bytes: int | None = None
) -> bool:
    """Return whether broadcasts are enabled and ``row_count`` rows of this schema are guaranteed to fit the limit.

    A schema with string columns qualifies only if their total size is given as ``string_bytes``.
    """
    is_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    sized_types = (
        _FIXED_WIDTH_TYPES if string_bytes is None else {*_FIXED_WIDTH_TYPES, "string"}
    )
    is_size_known = all(dtype in sized_types for _, dtype in df.dtypes)
    estimated_bytes = row_count * 8 * (len(df.columns) + 1) + (string_bytes or 0)
    return is_enabled and is_size_known and estimated_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if it fits the size limit; otherwise return it unchanged.

    Spark estimates a checkpoint's size from its source tables, so without the hint it would shuffle the other
    side of the join before discovering that the checkpoint is small.
    """
    padded_sizes = (
        coalesce(octet_length(name) + 7, lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_count, string_bytes = df.agg(
        count("*"), F.sum(sum(padded_sizes, lit(0)))
    ).first()
    return broadcast(df) if can_broadcast(df, row_count, string_bytes or 0) else df
