"""Count candidate phrases across pages with a single compact shuffle.

Most candidates occur once per page, so one row per candidate would be several times larger than the text. Instead,
each page sends each shard a single *bundle* of all the candidates that hash to it, at a few bytes each. The shard
sums the counts, assigns ids to the frequent groups, and returns the ids of each page's frequent candidates.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sitecast.llm.batches import repeat_indices, sizes_to_offsets, get_bytes_and_offsets
from sitecast.llm.darts import mix64

WORD = ["lang", "phrase"]
PAIR = ["first_part", "second_part"]

_BUNDLE_BASE_SCHEMA = "shard long, page long, codes binary, counts binary"
WORD_BUNDLE_SCHEMA = f"{_BUNDLE_BASE_SCHEMA}, lang string, words string"
PAIR_BUNDLE_SCHEMA = f"{_BUNDLE_BASE_SCHEMA}, first_parts binary, second_parts binary"

_COUNTS_BASE_SCHEMA = "count long, id long, page long, codes binary, ids binary"
WORD_COUNTS_SCHEMA = f"lang string, phrase string, {_COUNTS_BASE_SCHEMA}"
PAIR_COUNTS_SCHEMA = f"first_part long, second_part long, {_COUNTS_BASE_SCHEMA}"

_VARINT_PAYLOAD_BITS = 7
_VARINT_STOP_BIT = 1 << _VARINT_PAYLOAD_BITS


def bundle_words(
    page_id: int, language: str, words: pa.Array, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build ``WORD_BUNDLE_SCHEMA`` rows from a page's distinct words."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )
    columns, codes, offsets = _partition_by_shard(page_id, hashes, counts, num_shards)
    joined_words = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words.cast(pa.string()).take(codes)), " "
    )
    return pa.record_batch(
        {
            **columns,
            "lang": pa.repeat(language, len(joined_words)),
            "words": joined_words,
        }
    )


def bundle_pairs(
    page_id: int,
    first_ids: np.ndarray,
    second_ids: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
) -> pa.RecordBatch:
    """Build ``PAIR_BUNDLE_SCHEMA`` rows from a page's distinct id pairs, which must be sorted by first id."""
    hashes = mix64(mix64(first_ids.view(np.uint64)) + second_ids.view(np.uint64))
    columns, codes, offsets = _partition_by_shard(page_id, hashes, counts, num_shards)
    parts = {
        "first_parts": delta_encode(first_ids[codes], offsets),
        "second_parts": pack(second_ids[codes], offsets),
    }
    return pa.record_batch(columns | parts)


def count_shard(bundles: pa.Table, min_count: int, num_shards: int) -> pa.Table:
    """Return a row per frequent group (key, ``count``, ``id``) and a row of ids per ``page`` that contains any.

    Ids are unique across shards. The most frequent groups get the smallest ids, which take the fewest bytes.
    """
    bundles = bundles.combine_chunks().to_batches()[0]
    keys, (counts, offsets) = _keys(bundles), unpack(bundles["counts"])
    high, low = (
        column.dictionary_encode().indices.to_numpy() for column in keys.columns
    )
    groups = (
        pa.array(high.astype(np.int64) << 32 | low)
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals, row_by_group = np.zeros((2, groups.max() + 1), np.int64)
    np.add.at(totals, groups, counts)
    row_by_group[groups] = np.arange(len(groups))

    frequent = np.flatnonzero(totals >= min_count)
    frequent_counts = keys.take(row_by_group[frequent]).append_column(
        "count", pa.array(totals[frequent])
    )
    # Ids must not depend on bundle arrival order, because a failed task is retried.
    ranking = pc.sort_indices(
        frequent_counts,
        [("count", "descending"), *((name, "ascending") for name in keys.schema.names)],
    )
    new_ids = np.arange(len(frequent_counts)) * num_shards + bundles["shard"][0].as_py()
    id_by_group = np.full(len(totals), -1)
    id_by_group[frequent[ranking.to_numpy()]] = new_ids

    ids = id_by_group[groups]
    is_frequent = ids >= 0
    frequent_offsets = sizes_to_offsets(is_frequent)[offsets]
    codes = delta_encode(delta_decode(bundles["codes"])[is_frequent], frequent_offsets)
    id_mappings = pa.table(
        {
            "page": bundles["page"],
            "codes": codes,
            "ids": pack(ids[is_frequent], frequent_offsets),
        }
    )
    counts_with_ids = pa.table(
        frequent_counts.take(ranking).append_column("id", pa.array(new_ids))
    )
    return pa.concat_tables(
        [counts_with_ids, id_mappings.filter(np.diff(frequent_offsets) > 0)],
        promote_options="default",
    )


def decode_frequent_ids(id_mappings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the codes and ids of a page's frequent candidates, sorted by ascending id."""
    codes, (ids, _) = delta_decode(id_mappings["codes"].combine_chunks()), unpack(
        id_mappings["ids"].combine_chunks()
    )
    order = np.argsort(ids)
    return codes[order], ids[order]


def pack(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode non-negative integers, one binary value per offset range. The top bit marks a varint's last byte."""
    sizes = np.searchsorted(_VARINT_STOP_BIT ** np.arange(1, 9), numbers, "right") + 1
    (number_index, byte_index), bounds = repeat_indices(sizes), sizes_to_offsets(sizes)
    data = (numbers[number_index] >> _VARINT_PAYLOAD_BITS * byte_index).astype(
        np.uint8
    ) % _VARINT_STOP_BIT
    data[bounds[1:] - 1] |= _VARINT_STOP_BIT
    buffers = [None, pa.py_buffer(bounds[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original integers and offsets."""
    data, byte_offsets = get_bytes_and_offsets(values)
    bounds = np.append(0, np.flatnonzero(data >= _VARINT_STOP_BIT) + 1)
    shifted = (data % _VARINT_STOP_BIT).astype(
        np.int64
    ) << _VARINT_PAYLOAD_BITS * repeat_indices(np.diff(bounds))[1]
    return np.add.reduceat(shifted, bounds[:-1]), np.searchsorted(bounds, byte_offsets)


def delta_encode(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode and ``pack`` integers, which must be non-decreasing within each offset range."""
    deltas = np.diff(numbers, prepend=0)
    starts = offsets[offsets < len(numbers)]
    deltas[starts] = numbers[starts]
    return pack(deltas, offsets)


def delta_decode(values: pa.Array) -> np.ndarray:
    deltas, offsets = unpack(values)
    prefix_sums = sizes_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))


def _partition_by_shard(
    page_id: int, hashes: np.ndarray, counts: np.ndarray, num_shards: int
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return the common bundle columns, the page's codes sorted by shard, and the bundle offsets."""
    shard_ids = (hashes % num_shards).astype(np.min_scalar_type(num_shards))
    codes = np.argsort(shard_ids, kind="stable")
    distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
    offsets = sizes_to_offsets(sizes)
    key_columns = {
        "shard": distinct_shards.astype(np.int64),
        "page": np.full(len(distinct_shards), page_id),
    }
    return (
        key_columns
        | {
            "codes": delta_encode(codes, offsets),
            "counts": pack(counts[codes], offsets),
        },
        codes,
        offsets,
    )


def _keys(bundles: pa.RecordBatch) -> pa.RecordBatch:
    if "words" in bundles.schema.names:
        words = pc.split_pattern(bundles["words"], " ")
        return pa.record_batch(
            [bundles["lang"].take(words.value_parent_indices()), words.flatten()], WORD
        )
    return pa.record_batch(
        [delta_decode(bundles["first_parts"]), unpack(bundles["second_parts"])[0]], PAIR
    )
