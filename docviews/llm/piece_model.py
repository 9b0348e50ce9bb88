"""Parser for SentencePiece model files in the protobuf wire format."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece type and BPE model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with pieces, scores and piece types indexed by id.

    ``adds_space`` controls whether a space is prepended to each text. Unknown tokens decode to ``unknown_surface``.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_space: bool = True
    unknown_surface: str = " ⁇ "

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> PieceModel:
        """Load a ``.model`` file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls.parse(
            Path(
                directory or os.environ.get("TOKENIZER_DIR", ""), filename
            ).read_bytes()
        )

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialised model.

        Only BPE models with byte fallback and no text normalisation are supported. Others raise
        ``ValueError`` rather than produce incorrect ids.
        """
        fields = list(_iter_proto_fields(content))
        entries = [
            dict(_iter_proto_fields(value)) for number, value in fields if number == 1
        ]
        trainer, normaliser, denormaliser = (
            dict(
                _iter_proto_fields(
                    b"".join(value for number, value in fields if number == target)
                )
            )
            for target in (2, 3, 5)
        )
        kinds = tuple(entry.get(3, NORMAL) for entry in entries)
        unsupported = {
            "is not BPE": trainer.get(3) != BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(35),
            "puts spaces at the ends of words": trainer.get(24),
            "rewrites characters": normaliser.get(2) or denormaliser.get(2),
            "drops spaces or leaves them unmarked": normaliser.get(4, True)
            or not normaliser.get(5, True),
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"This SentencePiece model is not supported: it {', '.join(reasons)}."
            )
        return cls(
            tuple(entry[1].decode() for entry in entries),
            tuple(struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries),
            kinds,
            bool(normaliser.get(3, True)),
            trainer[44].decode() if 44 in trainer else cls.unknown_surface,
        )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field. Values are ints for varints and raw bytes otherwise."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
