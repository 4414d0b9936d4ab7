"""Split-block Bloom filters stored as tables: one filter per group, built by an aggregation and probed by a join.

Each block is a row of sixteen 64-bit words. A key hashes to one block and sets one bit in each of its words.
A large group therefore produces many small rows, and no task or driver has to hold a whole filter in memory.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    lit,
    log2,
    pmod,
    shiftright,
    xxhash64,
)

from sitecast.operators.joins import lookup_join, can_broadcast

_WORD_COLUMNS = tuple(f"word_{i}" for i in range(16))
_HASH_COLUMNS = ("_first_hash", "_second_hash")
FILTER_COLUMNS = ("n_blocks", "block", *_WORD_COLUMNS)

# Keys are probed in batches, so the false positive rate must be low: about two in a million at this load factor.
KEYS_PER_BLOCK = 32


def build_filters(df: DataFrame, group_col: str, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on ``keys`` per group, sized by row count, returning ``group_col`` and ``FILTER_COLUMNS``.

    Null keys are treated as ordinary values. Rows with a null group and blocks with no bits set are omitted.
    """
    # Round sizes up to powers of two to limit the number of distinct sizes each key is probed against.
    size_exponent = ceil(log2(ceil(count("*") / KEYS_PER_BLOCK)))
    sizes = df.groupBy(group_col).agg(_bit(size_exponent).alias("n_blocks"))
    hashed = lookup_join(df.select(group_col, *_hashes(keys)), sizes, [group_col])
    words = (bit_or(mask).alias(word) for word, mask in _masks().items())
    return hashed.groupBy(
        group_col, "n_blocks", pmod("_block_hash", "n_blocks").alias("block")
    ).agg(*words)


def find_candidate_groups(
    filters: DataFrame, group_col: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every group that contains a key from ``df``, with occasional false positives.

    Key types must match those used to build the filters, which are scanned without a shuffle. If the probes are too
    large to broadcast, all groups are returned unprobed, as that many keys would cause false positives anyway.
    """
    sizes = [size for (size,) in filters.select("n_blocks").distinct().collect()]
    probes = df.select(
        *_hashes(keys), explode(lit(sizes).cast("array<long>")).alias("_size")
    )
    if can_broadcast(probes, df.count() * len(sizes)):
        same_block = (col("n_blocks") == col("_size")) & (
            col("block") == pmod("_block_hash", "_size")
        )
        bit_checks = (
            col(word).bitwiseAND(mask) != 0 for word, mask in _masks().items()
        )
        filters = filters.join(
            broadcast(probes),
            reduce(operator.and_, bit_checks, same_block),
            "left_semi",
        )
    return filters.select(group_col).distinct()


def _hashes(keys: Sequence[str]) -> list[Column]:
    return [
        xxhash64(lit(seed), *keys).alias(name)
        for seed, name in enumerate(("_block_hash", *_HASH_COLUMNS))
    ]


def _masks() -> dict[str, Column]:
    """Return a single-bit mask for each word, with the bit position taken from six bits of the key's hashes."""
    bit_positions = (
        shiftright(name, 6 * i).bitwiseAND(63)
        for name in _HASH_COLUMNS
        for i in range(8)
    )
    return dict(zip(_WORD_COLUMNS, map(_bit, bit_positions), strict=True))


def _bit(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))
