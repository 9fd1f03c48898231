"""Load the vocabulary of a SentencePiece BPE model (Kudo and Richardson, 2018)."""

import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfcast.sources import files

# The character that SentencePiece uses to represent a space.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the SentencePiece protobuf schema, grouped by message.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
# Protobuf wire types, with the byte widths of the fixed-width types.
_VARINT = 0
_SIZED = 2
_FIXED_WIDTHS = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary, with space markers replaced by plain spaces.

    ``ids`` and ``scores`` are keyed by piece, and ``byte_ids`` is indexed by fallback byte value.
    ``surfaces`` holds the decoded bytes for each token ID. If ``leading_space`` is set, a space is
    prepended to the text before encoding.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    leading_space: bool = True

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PieceModel":
        """Read a ``.model`` file from any file system that Spark can access."""
        return cls.from_bytes(files.read_bytes(spark, path))

    @classmethod
    def from_bytes(cls, content: bytes) -> "PieceModel":
        """Parse a lossless model: BPE with byte fallback and no text normalization.

        Any other model raises ``ValueError``, because its token IDs would silently differ from
        those produced by the SentencePiece library.
        """
        fields = defaultdict(list)
        for field_number, value in _iter_protobuf_fields(content):
            fields[field_number].append(value)
        trainer, normalizer, denormalizer = (
            dict(_iter_protobuf_fields(b"".join(fields[spec])))
            for spec in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [dict(_iter_protobuf_fields(entry)) for entry in fields[_PIECES]]
        piece_types = [entry.get(_KIND, _NORMAL) for entry in entries]
        unsupported_checks = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "has user-defined or unused pieces": set(piece_types)
            - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "drops repeated spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "does not mark spaces": not normalizer.get(_MARK_SPACES, True),
            "puts spaces behind words": trainer.get(_SPACE_AS_SUFFIX),
        }
        if errors := [
            reason for reason, applies in unsupported_checks.items() if applies
        ]:
            raise ValueError(
                f"unsupported SentencePiece model: it {' and '.join(errors)}"
            )

        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for token_id, (entry, piece_type) in enumerate(zip(entries, piece_types)):
            piece = entry[_TEXT].decode().replace(SPACE_MARKER, " ")
            if piece_type == _NORMAL:
                ids[piece] = token_id
                (scores[piece],) = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
                surfaces.append(piece.encode())
            elif piece_type == _BYTE:
                value = int(piece.strip("<>"), 16)
                byte_ids[value] = token_id
                surfaces.append(bytes([value]))
            elif piece_type == _UNKNOWN:
                surfaces.append(trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))
            else:
                surfaces.append(b"")
        ordered_byte_ids = tuple(byte_ids[value] for value in range(256))
        return cls(
            ids,
            scores,
            ordered_byte_ids,
            tuple(surfaces),
            bool(normalizer.get(_LEADING_SPACE, 1)),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            is_length_delimited = wire_type == _SIZED
            length, offset = (
                _read_varint(message, offset)
                if is_length_delimited
                else (_FIXED_WIDTHS[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
