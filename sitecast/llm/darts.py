"""Weighted word shingles and their DartMinHash signatures.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element's hash seeds a Poisson
process that generates points (darts) in a weight-by-rank plane. A dart hits a set if it lies below the set's weight
for that element. Each dart maps to one signature position, which keeps the hit with the lowest rank. Two sets then
match at a position with probability equal to their weighted Jaccard similarity.

A set of total weight w needs only the darts up to a rank of about k ln k / w to fill k positions, so the cost is
the number of elements plus k ln k, rather than their product.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sitecast.llm.batches import bounded_slices, repeat_indices, sizes_to_offsets

# Weighting schemes that map a shingle's frequency in a text to its weight.
WEIGHTINGS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "binary": lambda counts: np.ones(len(counts)),
    "log": lambda counts: 1 + np.log(counts),
    "count": lambda counts: counts.astype(float),
}

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_CELLS_PER_BATCH = 2**15
# Inverse CDF sampling: a cell whose hash reaches n thresholds has n darts, so the count is Poisson with mean one.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)


@dataclass(frozen=True)
class WeightedSets:
    """Weighted sets in flat arrays: set ``i`` is the elements and weights from ``offsets[i]`` to ``offsets[i + 1]``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.weights, self.offsets[:-1])

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> "WeightedSets":
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        offsets = sizes_to_offsets(sizes)
        entries = np.arange(offsets[-1]) + np.repeat(
            self.offsets[indices] - offsets[:-1], sizes
        )
        return WeightedSets(self.elements[entries], self.weights[entries], offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def word_shingles(texts: pa.Array, size: int, weighting: str) -> WeightedSets:
    """Return each text's hashed shingles of ``size`` words, after lowercasing and splitting on whitespace.

    A shorter text, even an empty one, yields a single shingle of all its words, so no set is empty.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    words = tokens.flatten().dictionary_encode()
    vocabulary = (
        pc.utf8_lower(words.dictionary)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = pc.list_value_length(tokens).to_numpy()

    padding = np.maximum(size - word_counts, 0)
    padded = np.insert(
        word_hashes[words.indices.to_numpy()],
        np.repeat(np.cumsum(word_counts), padding),
        0,
    )
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for position in range(size):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[position : position + len(hashes)]
    shingle_counts = word_counts + padding - size + 1
    starts = sizes_to_offsets(word_counts + padding)[:-1].tolist()
    sorted_hashes = np.concatenate(
        [
            np.sort(hashes[i : i + n])
            for i, n in zip(starts, shingle_counts.tolist(), strict=True)
        ]
    )

    offsets = sizes_to_offsets(shingle_counts)
    is_run_start = np.concatenate(
        [[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]]
    )
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    weights = WEIGHTINGS[weighting](np.diff(run_starts))
    return WeightedSets(
        mix64(sorted_hashes[run_starts[:-1]]),
        weights,
        np.searchsorted(run_starts, offsets),
    )


def dart_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return the 64-bit ID of the lowest-ranked hit for each set (row) and signature position (column)."""
    signatures = np.zeros((len(sets), num_hashes), np.uint64)
    incomplete = np.arange(len(sets))
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(incomplete):
        for batch in bounded_slices(
            sets.sizes[incomplete] + int(2 * num_darts), _CELLS_PER_BATCH
        ):
            signatures[incomplete[batch]] = _earliest_darts(
                sets.take(incomplete[batch]), num_hashes, num_darts
            )
        # A retry with more darts regenerates the same low-ranked ones, so signatures do not depend on the rank limit.
        incomplete = incomplete[~signatures[incomplete].all(axis=1)]
        num_darts = num_darts * 1.5
    return signatures


def _earliest_darts(
    sets: WeightedSets, num_hashes: int, num_darts: float
) -> np.ndarray:
    """Compute signatures from roughly the first ``num_darts`` hits of each set, with 0 at positions without a hit.

    The plane is divided into regions whose sides double: region (v, r) starts at weight 2^v - 1 and rank 2^r - 1. Each
    region is divided into 2^r by 2^v cells of unit area, so few visited cells lie mostly outside the weight and rank
    limit, whether the weights are small or large.
    """
    set_ids = sets.owners
    rank_limits = num_darts / sets.totals
    elements = sets.elements
    weights = sets.weights
    hits = []
    for v in range(math.ceil(math.log2(weights.max() + 1))):
        if v:
            in_region = weights > 2**v - 1
            elements = elements[in_region]
            weights = weights[in_region]
            set_ids = set_ids[in_region]
        entries = np.arange(len(set_ids))
        for r in range(math.ceil(math.log2(rank_limits.max() + 1))):
            entries = entries[rank_limits[set_ids[entries]] > 2**r - 1]
            entry, ranks, dart_ids = _region_darts(
                elements[entries], weights[entries], rank_limits[set_ids[entries]], v, r
            )
            hits.append((set_ids[entries[entry]], ranks, dart_ids))
    hit_set_ids, ranks, dart_ids = map(np.concatenate, zip(*hits, strict=True))

    slots = hit_set_ids * num_hashes + ((dart_ids >> 32) * num_hashes >> 32).view(
        np.int64
    )
    min_ranks = np.full(len(sets) * num_hashes, np.inf)
    np.minimum.at(min_ranks, slots, ranks)
    signatures = np.zeros(len(min_ranks), np.uint64)
    is_min_rank = ranks == min_ranks[slots]
    np.maximum.at(signatures, slots[is_min_rank], dart_ids[is_min_rank] | 1)
    return signatures.reshape(len(sets), num_hashes)


def _region_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray, v: int, r: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and ID of each dart in region (v, r) below its element's weight and rank limit."""
    cell_height = 2.0 ** (r - v)
    column_limits = np.minimum((weights - (2**v - 1)) * cell_height, 2**r)
    row_limits = np.minimum((rank_limits - (2**r - 1)) / cell_height, 2**v)
    entry, column = repeat_indices(np.ceil(column_limits).astype(np.int64))
    row = np.zeros_like(column)
    if v:
        cell, row = repeat_indices(np.ceil(row_limits).astype(np.int64)[entry])
        entry, column = entry[cell], column[cell]
    cell_keys = (column << v | row) << 12 | v << 6 | r
    cell_hashes = mix64(elements[entry] + cell_keys.view(np.uint64) * _GOLDEN_GAMMA)

    cells, candidates = np.arange(len(entry)), []
    for dart_index, threshold in enumerate(_POISSON_CDF_THRESHOLDS):
        cells = cells[cell_hashes[cells] >= threshold]
        candidates.append(
            (cells, cell_hashes[cells] + (dart_index + 1) * _GOLDEN_GAMMA % 2**64)
        )
        if not len(cells):
            break
    cell, seeds = map(np.concatenate, zip(*candidates, strict=True))
    dart_hashes, entry = mix64(seeds), entry[cell]
    x, y = dart_hashes.view(np.uint32).reshape(-1, 2).T * 2.0**-32
    y = y + row[cell]
    hits = np.flatnonzero(
        (column[cell] + x < column_limits[entry]) & (y < row_limits[entry])
    )
    return entry[hits], 2**r - 1 + y[hits] * cell_height, mix64(dart_hashes[hits])
