"""Parse the vocabulary and options from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# The symbol that represents a space within a piece.
SPACE_SYMBOL = "▁"

# Piece types and the field numbers used here, from the public protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        value, offset = (
            _read_varint(message, offset)
            if tag & 7 in (0, 2)
            else (8 if tag & 7 == 1 else 4, offset)
        )
        if tag & 7:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """A byte-pair encoding (BPE) vocabulary with byte fallback. The lists are indexed by token id.

    Attributes:
        pieces: The text of each piece, with spaces unescaped.
        scores: Merge priorities. The merge that produces the higher-scoring piece is applied first.
        dummy_prefix: Whether to prepend a space to the text so its first word is encoded like any other.
    """

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a local ``.model`` file. Executors do not need access to it.

        Raises:
            ValueError: The model is not the lossless type used by language models: BPE with byte
                fallback, no normalization rules, and no user-defined or unused pieces.
        """
        sections = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in sections
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(sections).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        unsupported = {
            "another type than BPE": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "normalization rules": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "removal of spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "user-defined or unused pieces": {USER_DEFINED, UNUSED} & set(kinds),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"The model {path} is not supported. It has {', '.join(reasons)}"
            )
        return cls(
            [entry[_TEXT].decode().replace(SPACE_SYMBOL, " ") for entry in entries],
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            kinds,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            trainer.get(_UNKNOWN_SURFACE, cls.unknown_surface.encode()).decode(),
        )
