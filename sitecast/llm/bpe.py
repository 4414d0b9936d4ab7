"""Linear-time byte-level BPE encoding, and decoding.

Standard BPE repeatedly merges the highest-priority pair. Two properties yield the same ids: a token sequence is a
valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own bytes, and dropping the last
token of a valid sequence leaves a valid sequence. Every prefix of a word therefore has one possible last token. An
Aho-Corasick automaton lists the tokens that are suffixes of each prefix, the one compatible with the last token of
the preceding prefix is stored, and the ids are recovered by backtracking from the end.
"""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from sitecast.errors import SitecastError
from sitecast.llm.batches import (
    SLICE_BYTES,
    bounded_slices,
    map_texts,
    sizes_to_offsets,
    prepare_executors,
    get_bytes_and_offsets,
)
from sitecast.llm.tokenization import WordEncoder

# Vocabularies map these bytes to the same code point, and all other bytes to code points from 256 upward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_TO_LATIN_1 = {256 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)}
_SPACE = chr(256 + _NON_PRINTABLE_BYTES.index(ord(" ")))

# Which characters count as letters depends on the Unicode version, so use the library's own pre-tokenizer.
_PRE_TOKENIZER = ByteLevel(add_prefix_space=False, use_regex=True)
_PAIR_CACHE_SIZE = 2**18


class BpeCodec:
    """Column functions that encode and decode with a byte-level BPE file in the ``tokenizers`` format.

    Rows are processed independently without a shuffle: duplicate rows give duplicate results, other columns are
    ignored, and empty input returns no rows. Only the vocabulary is broadcast.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_executors(spark)
        self._vocabulary = spark.sparkContext.broadcast(ByteBpe(path))

    def encode(self, text: Column | str) -> Column:
        """Encode text without truncation. Null or empty text gives no ids, and special tokens get their own id."""
        vocabulary = self._vocabulary
        return map_texts(
            text, lambda texts: vocabulary.value.encode(texts), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        A null array gives an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        vocabulary = self._vocabulary

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in bounded_slices(_list_sizes(id_lists), SLICE_BYTES):
                    yield vocabulary.value.decode(id_lists[row_slice])

        return arrow_udf(decode_batches, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and then decode text, returning a struct of ``ids`` and ``decoded``.

        Equivalent to chaining ``encode`` and ``decode``, which needs two Python workers per task with separate caches.
        """
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocabulary.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )


class ByteBpe(WordEncoder):
    """A byte-level BPE tokenizer. The automaton and caches are built lazily by the first task that needs them."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        self._ids: dict[str, int] = config["model"]["vocab"]
        self._merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        super().__init__(self._special)

    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        encode_piece = self._table.encode
        for word in words:
            letters = word[1:]
            if word[0] == " " and letters.isascii() and letters.isalpha():
                yield array("i", encode_piece(_SPACE + letters)).tobytes()
            else:
                yield array("i", self._encode_any(word)).tobytes()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._token_bytes) - 1
        ids = id_lists.flatten().cast(pa.int64()).fill_null(unknown_id).to_numpy()
        data, token_offsets = get_bytes_and_offsets(
            self._token_bytes.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        parts = np.split(
            data, token_offsets[sizes_to_offsets(_list_sizes(id_lists))[1:-1]]
        )
        return pa.array(
            [part.tobytes().decode(errors="replace") for part in parts], pa.string()
        )

    def _encode_any(self, word: str) -> Iterator[int]:
        for index, part in enumerate(self._special_pattern.split(word)):
            if index % 2:
                yield self._special[part]
            else:
                for piece, _ in _PRE_TOKENIZER.pre_tokenize_str(part):
                    yield from self._table.encode(piece)

    @cached_property
    def _table(self) -> "PrefixEncoder":
        return PrefixEncoder(self._ids, self._merges)

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        bytes_by_id = {
            token_id: content.encode() for content, token_id in self._special.items()
        }
        for token, token_id in self._ids.items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token.translate(_TO_LATIN_1).encode("latin-1")
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.large_binary(),
        )


class PrefixEncoder:
    """Dynamic programming encoder over prefixes. Assumes the merges create no token twice or before its parts."""

    def __init__(self, ids: dict[str, int], merges: list[list[str]]) -> None:
        vocab_size = max(ids.values()) + 1
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._made_at = [-1] * vocab_size
        self._parts = [(0, 0)] * vocab_size
        self._lengths = [0] * vocab_size
        self._automaton = ahocorasick.Automaton()
        for symbol in (token for token in ids if len(token) == 1):
            self._admit(symbol, ids[symbol])
        for rank, (left, right) in enumerate(merges):
            pair = ids[left], ids[right]
            # Skip unreachable merges, which are always preempted by an earlier merge across the same boundary.
            if all(self._lengths[part] for part in pair) and self._stay_apart(
                *pair, before=rank
            ):
                token = ids[left + right]
                self._made_at[token], self._parts[token] = rank, pair
                self._admit(left + right, token)
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}

    def encode(self, piece: str) -> list[int]:
        pair_cache = self._compatible
        lengths = self._lengths
        vocab_size = len(self._lengths)
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        last_tokens: list[int] = []
        prefix_end = -1
        for end, token in self._automaton.iter(piece):
            if end == prefix_end:
                continue
            if end >= lengths[token]:
                previous = last_tokens[end - lengths[token]]
                is_compatible = pair_cache.get(
                    pair_key := previous * vocab_size + token
                )
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        previous, token
                    )
                if not is_compatible:
                    continue
            last_tokens.append(token)
            prefix_end = end
        ids = []
        while prefix_end >= 0:
            ids.append(last_tokens[prefix_end])
            prefix_end -= lengths[ids[-1]]
        return ids[::-1]

    def _admit(self, text: str, token: int) -> None:
        self._lengths[token] = len(text)
        self._automaton.add_word(text, token)

    def _stay_apart(self, left: int, right: int, before: int = 2**31) -> bool:
        """Return whether BPE on both tokens' bytes applies no merge of rank below ``before`` across their boundary.

        Undoes the merges that built the two tokens in reverse order. At each step, the pair at the boundary must have
        no merge that takes priority over the one just undone. Ties in rank go to the leftmost merge.
        """
        while self._ranks.get((left, right), before) >= before:
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            if left_rank > right_rank:
                before, left = left_rank, self._parts[left][1]
            elif right_rank >= 0:
                before = right_rank + 1
                right = self._parts[right][0]
            else:
                return True
        return False


def _list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )
    if not is_plain:
        raise SitecastError(
            "The tokenizer is not plain byte-level BPE with a token for every byte"
        )
