"""Parse SentencePiece model files, which are serialized as protocol buffers."""

from __future__ import annotations

import io
import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

# Piece types and field numbers, as defined by the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_UNKNOWN_SURFACE, _ADD_DUMMY_PREFIX = 44, 3

# Setting name -> (model section, field number, default value, only supported value).
_REQUIRED_SETTINGS = {
    "model_type": (_TRAINER, 3, 1, 2),
    "treat_whitespace_as_suffix": (_TRAINER, 24, 0, 0),
    "byte_fallback": (_TRAINER, 35, 0, 1),
    "normalization rules": (_NORMALIZER, 2, b"", b""),
    "remove_extra_whitespaces": (_NORMALIZER, 4, 1, 0),
    "escape_whitespaces": (_NORMALIZER, 5, 1, 1),
    "denormalization rules": (_DENORMALIZER, 2, b"", b""),
}
_NUMBER, _SIZED = 0, 2
_WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceFile:
    """A parsed model: piece strings, scores and types indexed by id, plus configurable settings."""

    spellings: list[str]
    scores: list[float]
    kinds: list[int]
    adds_space: bool
    unknown_text: bytes

    @classmethod
    def parse(cls, content: bytes) -> PieceFile:
        """Parse a lossless BPE model, i.e. one with byte fallback and no normalization."""
        sections = defaultdict(list)
        for field_number, value in _fields(content):
            sections[field_number].append(value)

        def get_setting(section: int, field: int, default: int | bytes) -> int | bytes:
            return dict(_fields(b"".join(sections[section]))).get(field, default)

        for name, (*lookup_args, supported_value) in _REQUIRED_SETTINGS.items():
            if get_setting(*lookup_args) != supported_value:
                raise ValueError(f"this model's choice of {name} is not supported")
        pieces = [dict(_fields(piece)) for piece in sections[_PIECES]]
        piece_types = [piece.get(_KIND, NORMAL) for piece in pieces]
        if not set(piece_types) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        return cls(
            [piece[_SPELLING].decode() for piece in pieces],
            [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces],
            piece_types,
            bool(get_setting(_NORMALIZER, _ADD_DUMMY_PREFIX, 1)),
            get_setting(_TRAINER, _UNKNOWN_SURFACE, " ⁇ ".encode()),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _NUMBER:
            yield field_number, _read_varint(stream)
            continue
        size = (
            _read_varint(stream)
            if wire_type == _SIZED
            else _WIRE_TYPE_SIZES.get(wire_type)
        )
        if size is None or stream.tell() + size > len(message):
            raise ValueError("not a whole SentencePiece model")
        yield field_number, stream.read(size)


def _read_varint(stream: io.BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value = value | (byte[0] & 0x7F) << shift
        shift = shift + 7
        if byte[0] < 0x80:
            return value
    raise ValueError("not a whole SentencePiece model")
