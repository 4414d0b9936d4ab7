"""Pages of a sorted phrase occurrence table. Each page maps positions to phrases for a few megabytes of whole texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from sitecast.llm.batches import get_bytes_and_offsets

# Delimiters for pieces of text and for words. Phrases can span word breaks but never piece breaks.
PIECE_BREAKS = b".,;:!?\n\x0b\x0c\r"
WORD_BREAKS = b" \t"

_LETTER, _WORD_BREAK, _PIECE_BREAK = range(3)
_BYTE_CLASSES = bytes(
    (
        _PIECE_BREAK
        if byte in PIECE_BREAKS
        else _WORD_BREAK if byte in WORD_BREAKS else _LETTER
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Occurrences:
    """Rows of (piece, position, phrase), sorted by piece and position.

    Attributes:
        places: Piece and position encoded as one increasing word index with a gap between pieces, so two values
            differ by one only if they are adjacent positions in the same piece.
        codes: The phrase that starts at each position, as an index into the page's phrase dictionary.
    """

    places: np.ndarray
    codes: np.ndarray

    @classmethod
    def of_words(cls, texts: pa.Array) -> tuple["Occurrences", pa.Array]:
        """Split texts into ASCII-lowercased words and return their occurrences and the dictionary of distinct words."""
        data, offsets = get_bytes_and_offsets(texts)
        lowercased = data.tobytes().lower()
        byte_classes = np.frombuffer(lowercased.translate(_BYTE_CLASSES), np.uint8)
        is_letter = byte_classes == _LETTER
        text_starts = offsets[offsets < len(data)]
        is_word_start = is_letter & ~np.roll(is_letter, 1)
        is_word_start[text_starts] = is_letter[text_starts]
        word_starts = np.flatnonzero(is_word_start)

        deltas = np.ones(len(word_starts) + 1, np.int64)
        deltas[
            np.searchsorted(
                word_starts,
                np.append(np.flatnonzero(byte_classes == _PIECE_BREAK), text_starts),
            )
        ] = 2
        letters = np.frombuffer(lowercased, np.uint8)[is_letter]
        word_offsets = np.append(np.flatnonzero(is_word_start[is_letter]), len(letters))
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(letters)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_starts), buffers
        ).dictionary_encode()
        return cls(np.cumsum(deltas[:-1]), words.indices.to_numpy()), words.dictionary

    def extended(self) -> tuple["Occurrences", np.ndarray, np.ndarray]:
        """Extend phrases by one word using a merge self-join on adjacent positions in the same piece.

        Two n-grams that start one word apart form an (n + 1)-gram. Returns the new occurrences, plus the prefix and
        suffix code for each new code. New codes are ordered by (prefix, suffix).
        """
        matches = np.flatnonzero(self.places[1:] == self.places[:-1] + 1)
        pairs = self.codes[matches].astype(np.int64) << 32 | self.codes[matches + 1]
        distinct_pairs, codes = np.unique(pairs, return_inverse=True)
        return Occurrences(self.places[matches], codes), *np.divmod(
            distinct_pairs, 2**32
        )

    def restricted(self, selected_codes: np.ndarray) -> "Occurrences":
        """Semi-join with ``selected_codes`` and renumber the codes in the order given."""
        code_mapping = np.full(self.codes.max() + 1, -1, np.int32)
        code_mapping[selected_codes] = np.arange(len(selected_codes))
        codes = code_mapping[self.codes]
        return Occurrences(self.places[codes >= 0], codes[codes >= 0])

    def to_bytes(self) -> bytes:
        """Serialise position deltas and codes. Both are mostly small, so they are byte-shuffled before compression."""
        values = np.column_stack([np.diff(self.places, prepend=0), self.codes]).astype(
            "<i4"
        )
        return zstandard.compress(values.view(np.uint8).T.tobytes(), 1)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> "Occurrences":
        byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
            8, -1
        )
        deltas, codes = np.ascontiguousarray(byte_planes.T).view("<i4").T
        return cls(np.cumsum(deltas), codes)
