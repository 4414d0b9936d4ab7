"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

Spark aggregates the corpus into a histogram of piece lengths, ``plan_sequences`` turns that into numbered slots for
each length, and each piece is assigned the slot matching its rank among pieces of that length. This shuffles neither
texts nor token ids; token ids are shuffled only when the sequences are assembled.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    raise_error,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sitecast.llm.batches import (
    select_id_and_text,
    sizes_to_offsets,
    prepare_executors,
    slice_text_batches,
)
from sitecast.llm.configurations import plan_sequences
from sitecast.llm.mixtures import Configuration
from sitecast.llm.tokenization import PIECE_SCHEMA, FileTokenizer, split_into_pieces
from sitecast.session import checkpoint, small_frame

_RANK_GROUPS_PER_PARTITION = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text yields one piece of length 1. A
    document longer than ``capacity`` is split into full pieces and a remainder; ``start`` is the piece's token offset
    in the document. The pieces of a sequence are contiguous from offset 0. Every row is packed, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return pack_pieces(
        _tokenize_into_pieces(texts, tokenizer_path, capacity, end_id, with_ids=False),
        capacity,
    )


def assemble_sequences(
    docs: DataFrame,
    placements: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build sequences from the ``placements`` that ``pack_documents`` returned for the same documents and arguments.

    Each row has a ``sequence_id``, its token ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces in order. The
    job fails if a piece's checksum shows that its text or the tokenizer has changed. Empty placements return no rows.
    """
    join_key = struct("doc_id", "piece", "length", "ids_crc32").alias("key")
    pieces = _tokenize_into_pieces(
        select_id_and_text(docs, id_column, text_column),
        tokenizer_path,
        capacity,
        end_id,
        with_ids=True,
    )
    distinct_pieces = pieces.select(join_key, "ids").dropDuplicates(["key"])
    token_ids = coalesce(
        "ids",
        raise_error(
            concat(lit("No document has the piece "), col("key").cast("string"))
        ),
    )
    placed_pieces = placements.select(join_key, "sequence_id", "offset").join(
        distinct_pieces, "key", "left"
    )
    sorted_pieces = sort_array(
        collect_list(
            struct("offset", "key.doc_id", "key.length", token_ids.alias("ids"))
        )
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows, which must have a ``length`` from 1 to ``capacity``.

    Pieces of equal length are interchangeable. Their other columns determine the slot assignment, so the result does
    not depend on input order.
    """
    spark = pieces.sparkSession
    prepare_executors(spark)
    piece_rows = checkpoint(
        pieces.drop("sequence_id", "offset").select("length", struct("*").alias("row"))
    )
    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in piece_rows.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}"
        )
    slots = spark.sparkContext.broadcast(_Slots.of(plan_sequences(counts)))

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def locate_slots(positions: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            slots.value.locate(positions.to_numpy()), ["sequence_id", "offset"]
        )

    return (
        _with_positions(piece_rows, counts)
        .select("row", locate_slots("position").alias("slot"))
        .select("row.*", "slot.*")
    )


def _tokenize_into_pieces(
    texts: DataFrame, tokenizer_path: str, capacity: int, end_id: int, *, with_ids: bool
) -> DataFrame:
    prepare_executors(texts.sparkSession)
    tokenizer = texts.sparkSession.sparkContext.broadcast(FileTokenizer(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            pieces = split_into_pieces(batch, tokenizer.value, end_id, capacity)
            if with_ids:
                offsets = pa.array(
                    sizes_to_offsets(pieces.rows["length"].to_numpy()), pa.int32()
                )
                yield pieces.rows.append_column(
                    "ids",
                    pa.ListArray.from_arrays(offsets, pieces.ids.astype(np.int32)),
                )
            else:
                yield pieces.rows

    return texts.mapInArrow(
        tokenize_batches,
        f"{PIECE_SCHEMA}, ids array<int>" if with_ids else PIECE_SCHEMA,
    )


def _with_positions(piece_rows: DataFrame, counts: np.ndarray) -> DataFrame:
    """Number the pieces from 0, shortest first. Frequent lengths are salted to avoid skewed window partitions.

    The two broadcast tables stay small: there is at most one group per length plus a few per shuffle partition.
    """
    spark = piece_rows.sparkSession
    num_groups = _RANK_GROUPS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    total = int(counts.sum())
    salt_counts = [
        (length, -(-count * num_groups // total))
        for length, count in enumerate(counts.tolist())
        if count
    ]
    salted = piece_rows.join(
        broadcast(small_frame(spark, salt_counts, "length long, salts long")), "length"
    ).select("row", "length", pmod(xxhash64("row"), col("salts")).alias("salt"))
    group_sizes = sorted(salted.groupBy("length", "salt").count().collect())
    starts = sizes_to_offsets(
        np.array([size for _, _, size in group_sizes], np.int64)
    ).tolist()
    group_offsets = [
        (length, salt, start)
        for (length, salt, _), start in zip(group_sizes, starts, strict=False)
    ]
    rank = row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    return (
        salted.withColumn("rank", rank)
        .join(
            broadcast(
                small_frame(spark, group_offsets, "length long, salt long, first long")
            ),
            ["length", "salt"],
        )
        .select("row", (col("first") + col("rank")).alias("position"))
    )


@dataclass(frozen=True)
class _Slots:
    """Runs of slots, sorted by piece length. Each run covers one length across all sequences of one configuration."""

    first_position: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    per_sequence: np.ndarray

    @classmethod
    def of(cls, plan: Counter[Configuration]) -> "_Slots":
        runs_by_length, sequence_id = defaultdict(list), 0
        for configuration, num_sequences in sorted(plan.items()):
            offset = 0
            for length, num_pieces in Counter(configuration).items():
                runs_by_length[length].append(
                    (
                        num_sequences * num_pieces,
                        length,
                        sequence_id,
                        offset,
                        num_pieces,
                    )
                )
                offset += length * num_pieces
            sequence_id += num_sequences
        runs = np.array(
            [
                run
                for length in sorted(runs_by_length)
                for run in runs_by_length[length]
            ],
            np.int64,
        ).reshape(-1, 5)
        return cls(sizes_to_offsets(runs[:, 0]), *runs[:, 1:].T)

    def locate(self, positions: np.ndarray) -> list[np.ndarray]:
        run = np.searchsorted(self.first_position, positions, "right") - 1
        sequence_index, slot_index = np.divmod(
            positions - self.first_position[run], self.per_sequence[run]
        )
        return [
            self.first_sequence[run] + sequence_index,
            self.first_offset[run] + slot_index * self.length[run],
        ]
