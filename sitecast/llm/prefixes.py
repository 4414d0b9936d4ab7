"""Rolling hashes for detecting shared conversation prefixes, using built-in Spark functions.

A prefix hash is the XOR of one term per message, derived from the message's digest and position. No text is
shuffled, and no step requires an entire conversation to fit in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from sitecast.operators.joins import broadcast_if_small
from sitecast.session import checkpoint

# Hashes are stored as two 64-bit halves; a single 64-bit hash would collide across billions of prefixes.
DIGEST_COLUMNS = ["digest_a", "digest_b"]
PREFIX_HASH_COLUMNS = ["prefix_a", "prefix_b"]

_SORT_COLUMNS = ["conv_id", "turn", *DIGEST_COLUMNS, "serial"]
_RANGE_KEYS = ["conv_id", "range"]


def message_digests(role: Column, text: Column) -> list[Column]:
    return [xxhash64(lit(name), role, text).alias(name) for name in DIGEST_COLUMNS]


def rolling_hashes(messages: DataFrame) -> DataFrame:
    """Add each message's 1-based ``position``, its ``PREFIX_HASH_COLUMNS`` and its conversation's ``n_turns``.

    ``messages`` must have ``conv_id``, a ``turn`` of any sortable type, and the ``DIGEST_COLUMNS``, which break ties.
    Rows are evenly range-partitioned, regardless of conversation boundaries. Positions and hashes are accumulated
    within each segment (the part of a conversation in one partition), up to and including the current message. Only
    conversations split across partitions, at most one per boundary, need totals carried between segments.
    """
    range_partitioned = messages.withColumn(
        "serial", monotonically_increasing_id()
    ).repartitionByRange(*_SORT_COLUMNS)
    with_partition_id = checkpoint(
        range_partitioned.withColumn("range", spark_partition_id())
    )
    conv_window = Window.partitionBy("conv_id")
    segment_window = Window.partitionBy(_RANGE_KEYS)
    running_window = segment_window.orderBy(_SORT_COLUMNS).rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window = conv_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )

    segment_counts = with_partition_id.groupBy(_RANGE_KEYS).count()
    segment_offsets = segment_counts.withColumns(
        {
            "earlier": F.sum("count").over(preceding_window),
            "n_turns": F.sum("count").over(conv_window),
        }
    )
    split_segments = broadcast_if_small(
        checkpoint(segment_offsets.filter(col("count") < col("n_turns")).drop("count"))
    )

    position = coalesce("earlier", lit(0)) + row_number().over(running_window)
    split_conv_messages = with_partition_id.join(
        split_segments, _RANGE_KEYS
    ).withColumn("position", position)
    segment_hashes = split_conv_messages.groupBy(_RANGE_KEYS).agg(
        *(bit_xor(term).alias(prefix) for prefix, term in _hash_terms().items())
    )
    preceding_hashes = segment_hashes.withColumns(
        {
            prefix: bit_xor(prefix).over(preceding_window)
            for prefix in PREFIX_HASH_COLUMNS
        }
    )

    with_position = with_partition_id.join(
        split_segments, _RANGE_KEYS, "left"
    ).withColumn("position", position)
    n_turns = coalesce("n_turns", count("*").over(segment_window))
    local_hash = struct(
        *(
            bit_xor(term).over(running_window).alias(prefix)
            for prefix, term in _hash_terms().items()
        )
    )
    with_partial_hashes = with_position.withColumns(
        {"own": local_hash, "n_turns": n_turns}
    ).join(preceding_hashes, _RANGE_KEYS, "left")
    hashes = (
        col("own")[prefix].bitwiseXOR(coalesce(prefix, lit(0))).alias(prefix)
        for prefix in PREFIX_HASH_COLUMNS
    )
    return checkpoint(
        with_partial_hashes.select(
            *messages.drop("turn").columns, "position", *hashes, "n_turns"
        )
    )


def previous_prefix_hash() -> list[Column]:
    """Return the hash of the messages preceding a ``rolling_hashes`` row. The empty prefix hashes to zero."""
    return [col(prefix).bitwiseXOR(term) for prefix, term in _hash_terms().items()]


def _hash_terms() -> dict[str, Column]:
    return {
        prefix: xxhash64("position", digest)
        for prefix, digest in zip(PREFIX_HASH_COLUMNS, DIGEST_COLUMNS, strict=True)
    }
