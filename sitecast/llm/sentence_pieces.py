"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

Normalised text starts as one symbol per character. Every adjacent pair that forms a vocabulary piece is pushed onto a
priority queue, highest score first with ties going to the leftmost pair. The top pair is merged and its new adjacent
pairs are pushed, until the queue is empty. Out-of-vocabulary symbols fall back to bytes or to the unknown piece.

A merge cannot cross a byte pair that occurs in no piece, so texts are split into words at those boundaries and BPE
runs once per distinct word. Each Arrow batch is validated against the ``sentencepiece`` library, which also applies
the model's normalisation rules.
"""

import codecs
import heapq
import re
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from sitecast.errors import SitecastError
from sitecast.llm.batches import (
    SLICE_BYTES,
    bounded_slices,
    repeat_indices,
    map_texts,
    sizes_to_offsets,
    prepare_executors,
    get_bytes_and_offsets,
)
from sitecast.llm.piece_models import (
    SPACE,
    WITHOUT_NORMALISATION,
    PieceType,
    Piece,
    read_piece_model,
)
from sitecast.llm.tokenization import WordEncoder

# sentencepiece replaces each byte of an invalid UTF-8 sequence, whereas Python replaces the sequence as a whole.
_DECODE_ERROR_HANDLER = "sitecast.replace_each_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


class SentencePieceCodec:
    """Column functions that match the ``sentencepiece`` library's encoding and decoding for a model file.

    Rows are processed independently without a shuffle, so duplicate rows give duplicate results, other columns are
    ignored, and empty input returns no rows. Only the vocabulary is broadcast.

    A task fails on any mismatch with the library. The ids of every word are validated, which covers all emitted ids.
    One in ``check_every`` rows of each batch is also validated end to end, which covers word splitting and decoding.
    """

    def __init__(self, spark: SparkSession, path: str, check_every: int = 64) -> None:
        prepare_executors(spark)
        self._vocabulary = spark.sparkContext.broadcast(
            PieceVocabulary(Path(path).read_bytes(), check_every)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, without truncation or BOS/EOS ids. Null or empty text gives an empty array."""
        vocabulary = self._vocabulary
        return map_texts(
            text, lambda texts: vocabulary.value.encode(texts), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, omitting control pieces and replacing each invalid UTF-8 byte with U+FFFD.

        A null array gives an empty string. Null and out-of-vocabulary ids are skipped.
        """
        vocabulary = self._vocabulary

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in bounded_slices(_list_lengths(id_lists), SLICE_BYTES):
                    yield vocabulary.value.decode(id_lists[row_slice])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in a single Python UDF, returning a struct of the ``ids`` and the ``decoded`` text."""
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocabulary.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )


def merge_by_agenda(word: str, priorities: Mapping[str, float]) -> list[str]:
    """Apply all possible BPE merges to a word, lowest priority value first, and return the resulting symbols."""
    size, get_priority = len(word), priorities.get
    # A symbol is a span of the word. `ends` maps its start index to its end index, and `starts` is the inverse.
    ends = list(range(1, size + 1))
    starts = list(range(-1, size))
    heap = [
        (priority, start, start + 1, start + 2)
        for start in range(size - 1)
        if (priority := get_priority(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        # Lazy deletion: skip a stale pair if either symbol has already been merged with another.
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (priority := get_priority(word[starts[start] : end])) is not None:
            heapq.heappush(heap, (priority, starts[start], start, end))
        if (
            end < size
            and (priority := get_priority(word[start : ends[end]])) is not None
        ):
            heapq.heappush(heap, (priority, start, end, ends[end]))
    return [word[start:end] for start, end in enumerate(ends) if end]


class PieceVocabulary(WordEncoder):
    """Executor-side implementation of ``SentencePieceCodec``. Represents the model's space marker as a plain space."""

    def __init__(self, model_proto: bytes, check_every: int = 64) -> None:
        super().__init__(special_tokens=())
        self._serialised = model_proto
        self._check_every = check_every
        self._model = model = read_piece_model(model_proto)
        texts_by_kind = {
            kind: [piece.text for piece in model.pieces if piece.kind == kind]
            for kind in PieceType
        }
        self._ids = {
            _replace_space_marks(piece.text): piece_id
            for piece_id, piece in enumerate(model.pieces)
        }
        self._priorities = {
            _replace_space_marks(piece.text): -piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        self._unknown_id = self._ids[texts_by_kind[PieceType.UNKNOWN][0]]

        user_defined = sorted(
            map(_replace_space_marks, texts_by_kind[PieceType.USER_DEFINED]),
            key=len,
            reverse=True,
        )
        self._fixed = (
            re.compile(f"({'|'.join(map(re.escape, user_defined))})")
            if user_defined
            else None
        )
        self._is_cut = _build_split_table([*self._priorities, *user_defined])

        kinds = np.array([piece.kind for piece in model.pieces])
        self._is_byte = kinds == PieceType.BYTE
        self._is_control = kinds == PieceType.CONTROL
        # The second half holds each piece's surface form at the start of a text.
        surfaces = [
            self._surface(piece, is_first)
            for is_first in (False, True)
            for piece in model.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        is_space = np.array([piece.text == SPACE for piece in model.pieces])
        self._is_silent = self._is_control | (is_space & model.trims_spaces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_pylist()
        processor = self._library
        ids = super().encode(
            pa.array(
                [_replace_space_marks(processor.normalize(text)) for text in strings],
                pa.large_string(),
            )
        )
        if not self._model.falls_back_to_bytes:
            ids = self._without_repeated_unknowns(ids)
        sample = strings[:: self._check_every]
        _require_equal(
            sample,
            ids[:: self._check_every].to_pylist(),
            processor.encode(sample, num_threads=1),
        )
        return ids

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        encoded = [self._encode_word(word) for word in words]
        _require_equal(
            words, encoded, self._library_for_words.encode(words, num_threads=1)
        )
        return (array("i", ids).tobytes() for ids in encoded)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.fill_null(id_lists.flatten(), -1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self._is_byte))
        ids, offsets = (
            ids[is_valid],
            sizes_to_offsets(is_valid)[sizes_to_offsets(_list_lengths(id_lists))],
        )

        # Use the start-of-text surface forms up to and including each row's first visible piece.
        visible_indices = np.append(np.flatnonzero(~self._is_silent[ids]), len(ids))
        prefix_ends = np.minimum(
            visible_indices[np.searchsorted(visible_indices, offsets[:-1])] + 1,
            offsets[1:],
        )
        row_indices, positions = repeat_indices(prefix_ends - offsets[:-1])
        surface_indices = ids.copy()
        surface_indices[offsets[row_indices] + positions] += len(self._is_byte)
        texts = self._joined(self._surfaces.take(surface_indices), ids, offsets)

        sample = [
            ids[offsets[row] : offsets[row + 1]].tolist()
            for row in range(0, len(id_lists), self._check_every)
        ]
        _require_equal(
            sample,
            texts[:: self._check_every].to_pylist(),
            list(map(self._library.decode, sample)),
        )
        return texts

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised)

    @cached_property
    def _library_for_words(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._serialised + WITHOUT_NORMALISATION
        )

    def _encode_word(self, word: str) -> list[int]:
        symbols = self._symbols(word)
        ids = list(map(self._ids.get, symbols))
        if None not in ids:
            return ids
        resolved_ids = []
        for symbol, piece_id in zip(symbols, ids, strict=True):
            if piece_id is not None:
                resolved_ids.append(piece_id)
            elif self._model.falls_back_to_bytes:
                resolved_ids += (
                    self._ids[f"<0x{byte:02X}>"]
                    for byte in symbol.replace(" ", SPACE).encode()
                )
            elif resolved_ids[-1:] != [self._unknown_id]:
                resolved_ids.append(self._unknown_id)
        return resolved_ids

    def _symbols(self, word: str) -> list[str]:
        """Split a word into BPE symbols. User-defined pieces are matched verbatim and never merged."""
        if self._fixed is None:
            return merge_by_agenda(word, self._priorities)
        symbols = []
        for index, part in enumerate(self._fixed.split(word)):
            symbols += [part] if index % 2 else merge_by_agenda(part, self._priorities)
        return symbols

    def _without_repeated_unknowns(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids within each row, including across word boundaries."""
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        is_unknown = np.append(ids == self._unknown_id, False)
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1))
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(keep_mask)[offsets], pa.int32()),
            ids[keep_mask[:-1]],
        )

    def _surface(self, piece: Piece, is_first: bool) -> bytes:
        match piece.kind:
            case PieceType.CONTROL:
                return b""
            case PieceType.UNKNOWN:
                return self._model.unknown_surface.encode()
            case PieceType.BYTE:
                return bytes.fromhex(piece.text[3:5])
        strip_leading_space = is_first and (
            self._model.adds_space or self._model.trims_spaces
        )
        return _replace_space_marks(
            piece.text.removeprefix(SPACE) if strip_leading_space else piece.text
        ).encode()

    def _joined(
        self, surfaces: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Concatenate each row's surface forms. Id sequences not produced by encoding may contain invalid UTF-8."""
        rows = pa.LargeListArray.from_arrays(offsets, surfaces)
        if not (self._is_byte[ids[:-1]] & self._is_control[ids[1:]]).any():
            try:
                return pc.binary_join(rows, pa.scalar(b"", pa.large_binary())).cast(
                    pa.string()
                )
            except pa.ArrowInvalid:
                pass
        byte_masks = pa.LargeListArray.from_arrays(offsets, self._is_byte[ids])
        return pa.array(
            map(_decode_with_replacement, rows.to_pylist(), byte_masks.to_pylist()),
            pa.string(),
        )


def _decode_with_replacement(surfaces: list[bytes], are_bytes: list[bool]) -> str:
    runs = groupby(zip(surfaces, are_bytes, strict=True), key=lambda entry: entry[1])
    return "".join(
        b"".join(surface for surface, _ in run).decode(errors=_DECODE_ERROR_HANDLER)
        for _, run in runs
    )


def _build_split_table(pieces: list[str]) -> np.ndarray:
    """Build a mask indexed by byte pair: true if the second byte starts a character and no piece contains the pair."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    # 0xFF never occurs in UTF-8, so it is a safe delimiter.
    data = np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
    is_boundary[data[:-1], data[1:]] = False
    return is_boundary.ravel()


def _replace_space_marks(text: str) -> str:
    return text.replace(SPACE, " ")


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(lists.value_lengths(), 0).to_numpy()


def _require_equal(inputs: list, own: list, expected: list) -> None:
    if inputs and own != expected:
        value, actual, reference = next(
            case
            for case in zip(inputs, own, expected, strict=True)
            if case[1] != case[2]
        )
        raise SitecastError(
            f"{value[:80]!r} gave {actual[:80]!r}, but the sentencepiece library gives {reference[:80]!r}"
        )
