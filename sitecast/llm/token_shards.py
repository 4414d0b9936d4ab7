"""Packed binary shards of token ids that a training loop can memory-map.

Each task tokenises its partition, buffers enough pieces for a shard, packs them with best-fit decreasing bin packing,
and writes the shard, so no shuffle is needed. A shard is a folder under ``shards`` with three NumPy files:

``input_ids.npy``
    A matrix of shape (sequences, ``sequence_length``). Ids are 16-bit if the vocabulary fits and 32-bit otherwise.
``cu_seqlens.npy``
    Cumulative segment lengths over the flattened matrix, from 0 to its size, as expected by variable-length attention.
    Trailing padding in a row is a separate segment.
``position_ids.npy.zst``
    Each token's position, reset to 0 for every segment; -1 marks padding. Compressed, as it is highly repetitive.

The Parquet table ``index`` records the location of every document piece.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sitecast.llm.batches import (
    select_id_and_text,
    sizes_to_offsets,
    prepare_executors,
    slice_text_batches,
)
from sitecast.llm.storage import (
    commit_index,
    open_file,
    qualify_path,
    read_index,
    write_file,
)
from sitecast.llm.tokenization import (
    PIECE_SCHEMA,
    FileTokenizer,
    PieceBatch,
    split_into_pieces,
)

_INDEX_SCHEMA = f"{PIECE_SCHEMA}, shard string, row long, offset long"


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_tokens: int = 2**23,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write all documents to shards of about ``shard_tokens`` tokens in a new ``folder``, and return the index.

    The index has columns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``shard``, ``row`` and
    ``offset``. ``end_id`` is appended to each document and also used for padding, so null or empty text gives a
    one-token piece. Documents longer than a sequence are split into pieces without truncation. Every row is written,
    including duplicates and rows with a null id. Pieces of equal length are packed in input order. Other columns are
    ignored, and empty input gives an empty index and no shards.
    """
    spark = docs.sparkSession
    prepare_executors(spark)
    root = qualify_path(spark, folder)
    id_dtype = np.dtype(
        "<u2"
        if max(FileTokenizer(tokenizer_path).largest_id, end_id) < 2**16
        else "<u4"
    )
    tokenizer = spark.sparkContext.broadcast(FileTokenizer(tokenizer_path))

    def write_shard(piece_batches: list[PieceBatch], prefix: str) -> pa.RecordBatch:
        pieces = pa.concat_batches([batch.rows for batch in piece_batches])
        lengths = pieces["length"].to_numpy()
        rows, offsets = best_fit_decreasing(lengths, sequence_length)
        ids = np.concatenate([batch.ids for batch in piece_batches], dtype=id_dtype)
        name = Shard.assemble(
            ids, lengths, rows, offsets, sequence_length, end_id
        ).write(root, prefix)
        locations = {
            "shard": pa.repeat(name, len(pieces)),
            "row": rows,
            "offset": offsets,
        }
        return pa.record_batch(
            [*pieces.columns, *locations.values()], [*pieces.schema.names, *locations]
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = (
            f"{TaskContext.get().partitionId():05}-{shard_number:03}"
            for shard_number in count()
        )
        buffer, buffered_tokens = [], 0
        for batch in slice_text_batches(batches):
            buffer.append(
                split_into_pieces(batch, tokenizer.value, end_id, sequence_length)
            )
            buffered_tokens += len(buffer[-1].ids)
            if buffered_tokens >= shard_tokens:
                yield write_shard(buffer, next(prefixes))
                buffer, buffered_tokens = [], 0
        if buffer:
            yield write_shard(buffer, next(prefixes))

    return commit_index(
        select_id_and_text(docs, id_column, text_column).mapInArrow(
            write_partition, _INDEX_SCHEMA
        ),
        root,
    )


def read_token_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index with each piece's ``ids`` read from the shards. Each task loads one shard at a time."""
    prepare_executors(spark)
    root = qualify_path(spark, folder)

    def attach_ids(pieces: pa.Table) -> pa.Table:
        input_ids = Shard.read(root, pieces["shard"][0].as_py()).input_ids
        rows, offsets, lengths = (
            pieces[column].to_numpy() for column in ("row", "offset", "length")
        )
        slices = [
            input_ids[row, offset : offset + length]
            for row, offset, length in zip(rows, offsets, lengths, strict=True)
        ]
        ids = pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(lengths), pa.int32()),
            np.concatenate(slices).astype("i4"),
        )
        return pieces.append_column("ids", ids)

    return (
        read_index(spark, root)
        .groupBy("shard")
        .applyInArrow(attach_ids, f"{_INDEX_SCHEMA}, ids array<int>")
    )


@dataclass(frozen=True)
class Shard:
    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    position_ids: np.ndarray

    @classmethod
    def assemble(
        cls,
        ids: np.ndarray,
        lengths: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray,
        width: int,
        pad_id: int,
    ) -> "Shard":
        """Build a shard by copying each piece from the concatenated ``ids`` to its assigned row and offset."""
        shape = (int(rows.max()) + 1, width)
        input_ids = np.full(shape, pad_id, ids.dtype)
        position_ids = np.full(shape, -1, "<i2" if width <= 2**15 else "<i4")
        positions = np.arange(width)
        for row, offset, piece in zip(
            rows, offsets, np.split(ids, sizes_to_offsets(lengths)[1:-1]), strict=True
        ):
            input_ids[row, offset : offset + len(piece)] = piece
            position_ids[row, offset : offset + len(piece)] = positions[: len(piece)]
        boundaries = np.union1d(
            rows * width + offsets + lengths, np.arange(shape[0] + 1) * width
        )
        return cls(input_ids, boundaries.astype("<i4"), position_ids)

    @classmethod
    def read(cls, root: str, name: str) -> "Shard":
        def read_bytes(filename: str) -> bytes:
            with open_file(f"{root}/shards/{name}/{filename}") as stream:
                return stream.read()

        return cls(
            np.load(io.BytesIO(read_bytes("input_ids.npy"))),
            np.load(io.BytesIO(read_bytes("cu_seqlens.npy"))),
            np.load(
                io.BytesIO(zstandard.decompress(read_bytes("position_ids.npy.zst")))
            ),
        )

    def write(self, root: str, prefix: str) -> str:
        """Write the shard and return its name, which has a content hash so retries with different rows don't collide."""
        digest = xxhash.xxh3_64(self.input_ids)
        digest.update(self.position_ids)
        name = f"{prefix}-{digest.hexdigest()}"
        folder = f"{root}/shards/{name}"
        write_file(f"{folder}/input_ids.npy", [_as_npy(self.input_ids)])
        write_file(f"{folder}/cu_seqlens.npy", [_as_npy(self.cu_seqlens)])
        write_file(
            f"{folder}/position_ids.npy.zst",
            [zstandard.compress(_as_npy(self.position_ids))],
        )
        return name


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, longest first, to the fullest row it fits in. Return each piece's row and offset."""
    rows, offsets = np.zeros((2, len(lengths)), np.int64)
    open_rows, row_count = FreeSpaceTree(capacity), 0
    for piece_index in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece_index])
        free_space, row = open_rows.take_tightest(length) or (capacity, row_count)
        row_count = max(row_count, row + 1)
        rows[piece_index], offsets[piece_index] = row, capacity - free_space
        open_rows.put(free_space - length, row)
    return rows, offsets


class FreeSpaceTree:
    """A segment tree of rows keyed by free space. Each node stores the maximum free space in its subtree.

    Lookups take O(log capacity) time, regardless of the number of rows.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, row: int) -> None:
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit row for ``length`` and return ``(free_space, row)``, or None if no row fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return free_space, row

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._rows[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _as_npy(values: np.ndarray) -> memoryview:
    stream = io.BytesIO()
    np.save(stream, values)
    return stream.getbuffer()
