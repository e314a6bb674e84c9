"""Parse the vocabulary and normaliser from a SentencePiece model file."""

import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# The character that represents a space in model files. It is replaced by a plain space in memory.
SPACE_MARK = "▁"

_REPEATED_SPACES_PATTERN = re.compile(b"  +")
_MODEL_TYPE_UNIGRAM, _MODEL_TYPE_BPE = 1, 2


class PieceType(IntEnum):
    """Piece types, with values matching the SentencePiece model format."""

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


@dataclass(frozen=True)
class Normalizer:
    """A deterministic transducer that applies longest-match rewrite rules, then whitespace rules.

    The rewrite rules are precompiled in the model as a double-array trie and a replacement table.
    Text matching ``protected`` is not rewritten.
    """

    rules: bytes
    protected: re.Pattern[bytes] | None
    adds_prefix: bool
    trims_spaces: bool

    def __call__(self, text: bytes) -> bytes:
        if not text:
            return text
        if self.rules:
            text = b"".join(self._rewritten(text))
        if self.trims_spaces:
            text = _REPEATED_SPACES_PATTERN.sub(b" ", text).lstrip(b" ")
        text = b" " * self.adds_prefix + text.replace(SPACE_MARK.encode(), b" ")
        return text.rstrip(b" ") if self.trims_spaces else text

    def _rewritten(self, text: bytes) -> Iterator[bytes]:
        replacements_offset = 4 + int.from_bytes(self.rules[:4], "little")
        units = memoryview(self.rules)[4:replacements_offset].cast("I")
        start = 0
        while start < len(text):
            if self.protected and (match := self.protected.match(text, start)):
                yield match[0]
                start = match.end()
                continue
            output, stop = text[start : start + 1], start + 1
            state = _child_offset(units[0])
            for pos in range(start, len(text)):
                state ^= text[pos]
                unit = units[state]
                if unit & 0x800000FF != text[pos] or not text[pos]:
                    break
                state ^= _child_offset(unit)
                if unit & 0x100:
                    offset = replacements_offset + (units[state] & 0x7FFFFFFF)
                    output = self.rules[offset : self.rules.index(0, offset)]
                    stop = pos + 1
            yield output
            start = stop


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    is_bpe: bool
    unknown_surface: str
    normalizer: Normalizer

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model, rejecting unsupported options that affect the output."""
        pieces = []
        trainer = {}
        normalizer = {}
        denormalizer = {}
        # The numeric keys below are field numbers from the model's protobuf schema.
        specs = {2: trainer, 3: normalizer, 5: denormalizer}
        for field_number, value in _iter_protobuf_fields(content):
            if field_number == 1:
                piece = dict(_iter_protobuf_fields(value))
                (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
                text = piece[1].decode().replace(SPACE_MARK, " ")
                pieces.append(
                    Piece(text, score, PieceType(piece.get(3, PieceType.NORMAL)))
                )
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        model_type = trainer.get(3, _MODEL_TYPE_UNIGRAM)
        user_defined = [
            piece.text for piece in pieces if piece.kind == PieceType.USER_DEFINED
        ]
        unsupported = {
            "word and character models": model_type
            not in (_MODEL_TYPE_UNIGRAM, _MODEL_TYPE_BPE),
            "unused pieces": any(piece.kind == PieceType.UNUSED for piece in pieces),
            "white space as a suffix": trainer.get(24),
            "unescaped white space": not normalizer.get(5, True),
            "denormalisation rules": denormalizer.get(2),
        }
        if used_features := [feature for feature, used in unsupported.items() if used]:
            raise ValueError(f"not supported: {', '.join(used_features)}")
        return cls(
            pieces,
            is_bpe=model_type == _MODEL_TYPE_BPE,
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            normalizer=Normalizer(
                rules=normalizer.get(2, b""),
                protected=compile_longest_match(
                    text.replace(" ", SPACE_MARK) for text in user_defined
                ),
                adds_prefix=bool(normalizer.get(3, True)),
                trims_spaces=bool(normalizer.get(4, True)),
            ),
        )


def compile_longest_match(texts: Iterable[str]) -> re.Pattern[bytes] | None:
    """Compile a regex matching the longest of ``texts`` at a position; return None if empty."""
    longest_first = sorted((text.encode() for text in texts), key=len, reverse=True)
    return (
        re.compile(b"|".join(map(re.escape, longest_first))) if longest_first else None
    )


def _child_offset(unit: int) -> int:
    """Return the relative offset of a double-array trie unit's children."""
    return (unit >> 10) << ((unit & 0x200) >> 6)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
