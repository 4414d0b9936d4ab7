"""Exact nearest neighbour search using a block matrix join with int8 quantisation.

Queries and candidates are hash-partitioned into blocks of bounded size, and each task gets one block from each side.
It quantises the vectors to int8 and multiplies them tile by tile. By the triangle inequality, the distance between two
quantised vectors is off by at most the sum of their quantisation errors, which gives lower and upper bounds on the
true distance. Only pairs whose lower bound is within a query's k-th best upper bound are recomputed from the original
vectors and pushed to that query's heap. The bounds always hold, so no neighbour is missed.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    exists,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sitecast.llm.batches import repeat_indices, prepare_executors

_TILE_QUERIES = 256
_TILE_CANDIDATES = 4096
_RECOMPUTE_BATCH_SIZE = 2**20
# Up to this many dimensions, int8 dot products are exact in the fast float32 routines.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2
# Allows for floating-point error in a bound, relative to the vector norms.
_BOUND_TOLERANCE = 1e-6

_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = 2**21,
    query_block_components: int = 2**23,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the Euclidean distance in double precision, and ties go to the smaller id. ``exclude_self`` skips
    candidates with the query's id. A row is excluded if its id is null or its vector is null, empty, zero or contains
    a null or non-finite value. Only vectors of the same dimension are compared. Rows that share an id are
    deduplicated, keeping the minimum distance. Other columns are ignored, and an empty side returns no rows.
    A candidate block holds about ``block_components`` values. All candidates are shuffled once per query block, so
    query blocks have a separate, larger size.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    prepare_executors(spark)
    queries, candidates = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    # Each query also needs memory for its heap, estimated at eight values per entry.
    num_query_blocks = _block_count(
        queries, col("dims") + 8 * k, query_block_components
    )
    num_candidate_blocks = max(
        _block_count(candidates, col("dims"), block_components),
        spark.sparkContext.defaultParallelism // num_query_blocks,
    )

    def search_cogroup(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not query_rows.num_rows or not candidate_rows.num_rows:
            return _MATCHES_SCHEMA.empty_table()
        candidate_block = _Block.of(
            *_drop_excess_duplicates(*_to_ids_and_matrix(candidate_rows), k + 1)
        )
        return _search_block(
            _Block.of(*_to_ids_and_matrix(query_rows)), candidate_block, k, exclude_self
        )

    keys = ["dims", "query_block", "candidate_block"]
    left = _partition_and_replicate(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    right = _partition_and_replicate(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    matches = (
        left.groupBy(keys)
        .cogroup(right.groupBy(keys))
        .applyInArrow(search_cogroup, from_arrow_schema(_MATCHES_SCHEMA))
    )
    nearest = matches.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return nearest.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    # NaN sorts above infinity, so the min and max are enough to detect both non-finite and all-zero vectors.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    is_valid = (
        col("id").isNotNull()
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & ~exists("vector", isnull)
    )
    return vectors.where(is_valid).withColumn("dims", F.size("vector"))


def _block_count(rows: DataFrame, size: Column, block_size: int) -> int:
    return max(1, -(-(rows.agg(F.sum(size)).first()[0] or 0) // block_size))


def _partition_and_replicate(
    rows: DataFrame, own: str, own_count: int, other: str, other_count: int
) -> DataFrame:
    """Hash-partition rows by id, to spread out duplicate vectors, and replicate them to the other side's blocks."""
    return rows.withColumn(
        own, pmod(xxhash64("id"), lit(own_count)).cast("int")
    ).withColumn(other, explode(sequence(lit(0), lit(other_count - 1))))


@dataclass(frozen=True)
class _Block:
    """Vectors with their int8 codes. ``errors`` bounds the distance from each vector to its dequantised code."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "_Block":
        max_abs = np.abs(vectors).max(axis=1)
        codes = np.rint(vectors / max_abs[:, None] * 127).astype(np.int8)
        dequantised = codes * (max_abs / 127)[:, None]
        squared_norms = np.square(dequantised).sum(axis=1)
        errors = np.linalg.norm(
            vectors - dequantised, axis=1
        ) + _BOUND_TOLERANCE * np.sqrt(squared_norms)
        return cls(ids, vectors, codes, max_abs / 127, squared_norms, errors)

    def tiles(self, size: int) -> list["_Block"]:
        starts = range(0, len(self.ids), size)
        return [
            _Block(*(values[start : start + size] for values in vars(self).values()))
            for start in starts
        ]


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["id"].to_numpy(), values.astype(np.float64).reshape(rows.num_rows, -1)


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``copies`` smallest ids of each distinct vector, since the rest always lose the tie-break."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    pairs, rows = np.unique(
        np.column_stack([group_ids, ids]), axis=0, return_index=True
    )
    keep_indices = np.sort(rows[repeat_indices(np.bincount(pairs[:, 0]))[1] < copies])
    return ids[keep_indices], vectors[keep_indices]


def _search_block(
    queries: _Block, candidates: _Block, k: int, exclude_self: bool
) -> pa.Table:
    candidate_tiles = candidates.tiles(_TILE_CANDIDATES)
    matches = []
    # This many rows are guaranteed to contain k distinct ids.
    search_depth = k + len(candidates.ids) - len(np.unique(candidates.ids))
    for query_tile in queries.tiles(_TILE_QUERIES):
        heaps = [_TopKHeap(k) for _ in query_tile.ids]
        for tile in candidate_tiles:
            limits = np.array([heap.limit for heap in heaps])
            rows, columns = _prune_candidate_pairs(
                query_tile, tile, limits, search_depth, exclude_self
            )
            distances, ids = (
                _exact_distances(query_tile.vectors, tile.vectors, rows, columns),
                tile.ids[columns],
            )
            nearest = np.lexsort((ids, distances, rows))[
                repeat_indices(np.bincount(rows))[1] < search_depth
            ]
            for row, distance, vec_id in zip(
                *(array[nearest].tolist() for array in (rows, distances, ids)),
                strict=True,
            ):
                heaps[row].offer(distance, vec_id)
        records = [
            {"query_id": query_id, "vec_id": vec_id, "score": distance}
            for query_id, heap in zip(query_tile.ids.tolist(), heaps, strict=True)
            for distance, vec_id in heap.entries()
        ]
        matches.append(pa.Table.from_pylist(records, _MATCHES_SCHEMA))
    return pa.concat_tables(matches)


def _prune_candidate_pairs(
    queries: _Block,
    candidates: _Block,
    limits: np.ndarray,
    search_depth: int,
    exclude_self: bool,
) -> tuple[np.ndarray, ...]:
    """Return the query and candidate indices of the pairs in a tile that the distance bounds cannot rule out."""
    dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    )
    products = (
        queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    ) * candidates.scales
    squared_distances = (
        queries.squares[:, None]
        + candidates.squares
        - products * (2 * queries.scales[:, None])
    )
    estimates = np.sqrt(np.maximum(squared_distances, 0))
    errors = queries.errors[:, None] + candidates.errors
    is_excluded = (queries.ids[:, None] == candidates.ids) & exclude_self
    if len(candidates.ids) >= search_depth:
        upper_bounds = np.where(is_excluded, np.inf, estimates + errors)
        limits = np.fmin(
            limits,
            np.partition(upper_bounds, search_depth - 1, axis=1)[:, search_depth - 1],
        )
    return np.nonzero(~((estimates - errors > limits[:, None]) | is_excluded))


def _exact_distances(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(rows))
    batch_size = max(1, _RECOMPUTE_BATCH_SIZE // queries.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.sqrt(
            np.square(queries[rows[batch]] - candidates[columns[batch]]).sum(axis=1)
        )
    return distances


class _TopKHeap:
    """A max-heap of the ``k`` nearest distinct ids seen so far."""

    def __init__(self, k: int) -> None:
        self._k = k
        self._heap: list[tuple[float, int]] = []
        self._distances: dict[int, float] = {}

    @property
    def limit(self) -> float:
        return -self._heap[0][0] if len(self._heap) == self._k else np.inf

    def offer(self, distance: float, vec_id: int) -> None:
        if vec_id in self._distances:
            distance = min(distance, self._distances[vec_id])
            self._heap.remove((-self._distances[vec_id], -vec_id))
            heapq.heapify(self._heap)
        self._distances[vec_id] = distance
        heapq.heappush(self._heap, (-distance, -vec_id))
        if len(self._heap) > self._k:
            del self._distances[-heapq.heappop(self._heap)[1]]

    def entries(self) -> list[tuple[float, int]]:
        return [(distance, vec_id) for vec_id, distance in self._distances.items()]
