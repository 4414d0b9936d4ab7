"""Reading the pieces and settings of a SentencePiece model file, which is one protocol buffer message."""

import struct
from collections import defaultdict
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from sitecast.errors import SitecastError

SPACE = "▁"
"""The symbol that represents a space in a piece."""

WITHOUT_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")
"""Append to a serialised model to clear its character map and disable the dummy prefix and whitespace trimming."""

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages, respectively.
_PIECES = 1
_TRAINING = 2
_NORMALISATION = 3
_DENORMALISATION = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4
_MARKS_SPACES = 5

_MERGE_TYPE = 2
_VARINT, _SIZED = 0, 2
_FIXED_SIZES = {1: 8, 5: 4}


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


class PieceModel(NamedTuple):
    """The pieces ordered by id, and the settings that encoding and decoding depend on."""

    pieces: list[Piece]
    falls_back_to_bytes: bool
    unknown_surface: str
    adds_space: bool
    trims_spaces: bool


def read_piece_model(serialised: bytes) -> PieceModel:
    """Parse a serialised model, raising ``SitecastError`` if its output would differ from plain BPE."""
    model = _parse_fields(serialised)
    trainer_spec, normaliser_spec, denormaliser_spec = (
        _parse_last_values(b"".join(model[field_number]))
        for field_number in (_TRAINING, _NORMALISATION, _DENORMALISATION)
    )
    pieces = [
        Piece(
            piece[_TEXT].decode(),
            *struct.unpack("<f", piece.get(_SCORE, bytes(4))),
            PieceType(piece.get(_KIND, 1)),
        )
        for piece in map(_parse_last_values, model[_PIECES])
    ]
    unsupported_features = {
        "is not of the merge (BPE) type": trainer_spec.get(_MODEL_TYPE) != _MERGE_TYPE,
        "has unused pieces": any(piece.kind == PieceType.UNUSED for piece in pieces),
        "has rules for denormalisation": denormaliser_spec.get(_CHARACTER_MAP),
        "leaves spaces unmarked": not normaliser_spec.get(_MARKS_SPACES, True),
    }
    if reasons := [
        reason for reason, is_present in unsupported_features.items() if is_present
    ]:
        raise SitecastError(
            f"This SentencePiece model {' and '.join(reasons)}, which is not supported"
        )
    return PieceModel(
        pieces,
        falls_back_to_bytes=bool(trainer_spec.get(_BYTE_FALLBACK)),
        unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        adds_space=bool(normaliser_spec.get(_ADDS_SPACE, True)),
        trims_spaces=bool(normaliser_spec.get(_TRIMS_SPACES, True)),
    )


def _parse_fields(message: bytes) -> dict[int, list]:
    """Return all values of each field, keyed by field number: varints as integers and everything else as raw bytes."""
    stream = BytesIO(message)
    values = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            values[field_number].append(_read_varint(stream))
        elif wire_type == _SIZED or wire_type in _FIXED_SIZES:
            values[field_number].append(
                stream.read(_FIXED_SIZES.get(wire_type) or _read_varint(stream))
            )
        else:
            raise SitecastError("This is not a SentencePiece model")
    return values


def _parse_last_values(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_fields(message).items()
    }


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise SitecastError("The SentencePiece model is cut short")
