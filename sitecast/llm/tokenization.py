"""Tokenise batches of text, encoding each distinct word once, and split the token ids into pieces."""

import json
import os
import zlib
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sitecast.llm.batches import repeat_indices, sizes_to_offsets, get_bytes_and_offsets

# About 90 MB per Python worker.
CACHED_WORDS = 650_000
_LONGEST_CACHED_WORD = 32
_EVICTIONS_PER_RESET = 32

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_MARKS = b"!#$%&*,.:;?"
_SEPARATOR = " ~"
_WORDS_PER_CALL = 128
_PROBE_TEXT = "It's  one of the 12 345 New York tests ,\n\n  of\tspaces \nand lines. \nself.name, a*b#c? $d;e:f!g%h&i"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(ABC):
    """Base class for encoders whose tokens never span a word and the whitespace or punctuation after it.

    Texts are split at those boundaries, except inside ``special_tokens``, and words are only encoded on a cache miss.
    The cache affects performance but never the resulting ids.
    """

    def __init__(self, special_tokens: Iterable[str]) -> None:
        self._known: dict[bytes, bytes] = {}
        self._evictions = 0
        self._is_mark = np.zeros(256, bool)
        self._is_mark[list(set(_MARKS) - set("".join(special_tokens).encode()))] = True

    @abstractmethod
    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        """Encode each word, including its leading whitespace, as packed 32-bit token ids."""

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no token crosses, including the start and end of every text."""
        return _word_offsets(data, text_offsets, self._is_mark)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        boundaries = self.word_offsets(data, text_offsets)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) + len(distinct_words) > CACHED_WORDS:
            self._evict()
        cache = self._known
        uncached_words = [word for word in distinct_words if word not in cache]
        cache.update(
            zip(
                uncached_words,
                self.encode_words([word.decode() for word in uncached_words]),
                strict=True,
            )
        )
        packed, id_offsets = get_bytes_and_offsets(
            pa.array(map(cache.get, distinct_words), pa.large_binary()).take(
                words.indices
            )
        )
        for word in uncached_words:
            if len(word) > _LONGEST_CACHED_WORD:
                del cache[word]
        list_offsets = id_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(list_offsets, pa.int32()), packed.view(np.int32)
        )

    def _evict(self) -> None:
        """Evict the newest entries, as frequent words are cached early. Periodically clear all to handle data drift."""
        self._evictions += 1
        retain_count = (
            CACHED_WORDS * 3 // 4 if self._evictions % _EVICTIONS_PER_RESET else 0
        )
        self._known = dict(islice(self._known.items(), retain_count))


def _word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Return the offsets of text boundaries, definite whitespace run starts, and punctuation after an ASCII letter."""
    spaces = (
        np.flatnonzero(((data[2:] == 0x20) | (data[2:] == 0x0A)) & (data[1:-1] > 0x20))
        + 2
    )
    may_follow_space = (data[spaces - 1] >= 0x80) & np.isin(
        data[spaces - 2], _WIDE_SPACE_BYTES
    )
    after_letter = ((data[:-1] | 0x20) - ord("a")) < 26
    candidates = (
        np.flatnonzero(after_letter & (data[1:] > 0x20) & (data[1:] <= max(_MARKS))) + 1
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_space]] = is_boundary[
        candidates[is_punctuation[data[candidates]]]
    ] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class FileTokenizer(WordEncoder):
    """Encoder matching the ``tokenizers`` library for a tokenizer file, with no added tokens, truncation or padding.

    Falls back to encoding whole texts if a probe text shows that tokens depend on neighbouring words.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        super().__init__(
            token["content"] for token in json.loads(self._definition)["added_tokens"]
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        return super().encode(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._ids(_PROBE_TEXT)
        ]

    @property
    def largest_id(self) -> int:
        return max(self._library.get_vocab().values())

    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        # Per-call overhead dominates, so batch words into one text with a separator token after each.
        batchable_words = [
            word for word in words if word[0] in " \n" and not word[-1].isspace()
        ]
        separator_ids, encoded = self._ids(_SEPARATOR), {}
        for start in range(
            0, len(batchable_words) if len(separator_ids) == 1 else 0, _WORDS_PER_CALL
        ):
            batch = batchable_words[start : start + _WORDS_PER_CALL]
            ids = np.array(self._ids(_SEPARATOR.join([*batch, ""])), np.int32)
            ends, packed = (
                4 * np.flatnonzero(ids == separator_ids[0])
            ).tolist(), ids.tobytes()
            # Extra separators mean a word contains the separator token; that batch is then encoded word by word.
            if len(ends) == len(batch):
                encoded.update(
                    zip(
                        batch,
                        (packed[a + 4 : b] for a, b in pairwise([-4, *ends])),
                        strict=True,
                    )
                )
        return (
            encoded.get(word) or array("i", self._ids(word)).tobytes() for word in words
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._works_by_word:
            return super().encode(texts)
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _ids(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids


@dataclass(frozen=True)
class PieceBatch:
    """Piece metadata rows (``PIECE_SCHEMA``) and their concatenated token ids."""

    rows: pa.RecordBatch
    ids: np.ndarray


def split_into_pieces(
    docs: pa.RecordBatch, encoder: WordEncoder, end_id: int, max_length: int
) -> PieceBatch:
    """Encode documents, append ``end_id`` to each, and split them into pieces of at most ``max_length`` tokens."""
    encoded = encoder.encode(docs["text"])
    text_offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), text_offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(text_offsets) + 1
    doc_indices, piece_indices = repeat_indices(-(-doc_lengths // max_length))
    starts = piece_indices * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    checksums = [
        zlib.crc32(piece) for piece in np.split(ids, sizes_to_offsets(lengths)[1:-1])
    ]
    columns = [
        docs["doc_id"].take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        lengths,
        pa.array(checksums, pa.int64()),
    ]
    return PieceBatch(
        pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"]),
        ids,
    )
