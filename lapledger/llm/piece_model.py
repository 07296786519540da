"""SentencePiece normalizer that tracks the source offset of every normalized byte."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_MARKER = "▁".encode()
SPACE = ord(" ")

# Field numbers and enum values of the SentencePiece model format.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_TYPE, USER_DEFINED = 1, 3, 4
MODEL_TYPE, WHITESPACE_AS_SUFFIX, BPE = 3, 24, 2
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
# A normalizer spec with an empty map and all three flags off. Appending it to a model overrides the model's own spec.
IDENTITY_NORMALIZER_SPEC = bytes([0x1A, 8, 0x12, 0, 0x18, 0, 0x20, 0, 0x28, 0])


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while shift == 0 or message[position - 1] & 0x80:
            value |= (message[position] & 0x7F) << shift
            position, shift = position + 1, shift + 7
        return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]


def settings(model: bytes, spec_field: int) -> dict[int, int | bytes]:
    """Parse one of the model's specs into a dict. As in protobuf, later values override earlier ones."""
    return dict(
        fields(
            b"".join(
                value
                for field_number, value in fields(model)
                if field_number == spec_field
            )
        )
    )


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, then their zero-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self.replacements = compiled[trie_end:]

    def longest_prefixes(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each position where a rule matches to the end offset and replacement of the longest match.

        The trie traversal is vectorized over all start positions and advances one byte per iteration.
        """
        if not len(self.units):
            return {}
        longest_matches: dict[int, tuple[int, bytes]] = {}
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._step(self.units[0]))
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes, depth = nodes ^ labels, depth + 1
            units = self.units[nodes]
            nodes = nodes ^ self._step(units)
            is_match = units & 0x800000FF == labels
            is_terminal = is_match & (units & 0x100 > 0)
            replacement_offsets = self.units[nodes[is_terminal]] & 0x7FFFFFFF
            for start, offset in zip(
                starts[is_terminal].tolist(), replacement_offsets.tolist()
            ):
                longest_matches[start] = (
                    start + depth,
                    self.replacements[offset : self.replacements.index(0, offset)],
                )
            is_active = is_match & (starts + depth < len(data))
            starts = starts[is_active]
            nodes = nodes[is_active]
        return longest_matches

    @staticmethod
    def _step(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 0x200) >> 6)


@dataclass(frozen=True)
class Normalizer:
    """Rewrites a text by the character map, tidies and marks its spaces, and records the alignment."""

    rules: CharacterMap
    verbatim: re.Pattern[bytes] | None
    adds_space: bool
    space_is_suffix: bool
    removes_extra_spaces: bool
    space: bytes

    @classmethod
    def of(cls, model: bytes) -> "Normalizer":
        """Build the normalizer for a serialized model. User-defined symbols are left unchanged."""
        spec = settings(model, NORMALIZER_SPEC)
        pieces = (
            dict(fields(value))
            for field_number, value in fields(model)
            if field_number == PIECES
        )
        symbols = [
            piece[PIECE_TEXT]
            for piece in pieces
            if piece.get(PIECE_TYPE) == USER_DEFINED
        ]
        symbol_pattern = b"|".join(
            map(re.escape, sorted(symbols, key=len, reverse=True))
        )
        return cls(
            rules=CharacterMap(spec.get(CHARACTER_MAP, b"")),
            verbatim=re.compile(symbol_pattern) if symbols else None,
            adds_space=bool(spec.get(DUMMY_PREFIX, True)),
            space_is_suffix=bool(
                settings(model, TRAINER_SPEC).get(WHITESPACE_AS_SUFFIX, False)
            ),
            removes_extra_spaces=bool(spec.get(REMOVE_EXTRA_SPACES, True)),
            space=SPACE_MARKER if spec.get(ESCAPE_SPACES, True) else b" ",
        )

    def normalize(self, source: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the normalized UTF-8 bytes and the source offset of each byte, plus a final end offset."""
        data, offsets, content_start = self._rewrite(source)
        end = len(source)
        if self.removes_extra_spaces:
            data, offsets = _collapse_spaces(data, offsets)
        else:
            content_start = 0
        if content_start == end:
            return b"", np.array([end], np.int32)
        text = data.tobytes().replace(b" ", self.space)
        offsets = np.repeat(offsets, np.where(data == SPACE, len(self.space), 1))
        if self.adds_space and not self.space_is_suffix:
            text = self.space + text
            offsets = np.concatenate(
                [np.full(len(self.space), content_start, np.int32), offsets]
            )
        while self.removes_extra_spaces and text.endswith(self.space, 0, len(offsets)):
            end = offsets[-len(self.space)]
            offsets = offsets[: -len(self.space)]
        suffix = self.space if self.adds_space and self.space_is_suffix else b""
        return text[: len(offsets)] + suffix, np.concatenate(
            [offsets, np.full(len(suffix) + 1, end, np.int32)]
        )

    def _rewrite(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply leftmost-longest rules. Return the bytes, their source offsets and the offset after leading spaces."""
        char_starts = np.arange(len(source), dtype=np.int32)
        char_starts[source & 0xC0 == 0x80] = 0
        char_starts = np.maximum.accumulate(char_starts)
        matches = self.rules.longest_prefixes(source)
        for symbol in self.verbatim.finditer(source.tobytes()) if self.verbatim else ():
            matches[symbol.start()] = symbol.end(), symbol.group()
        chunks, offsets, cursor = [], [], 0
        for start in sorted(matches):
            if start >= cursor:
                end, replacement = matches[start]
                chunks += [source[cursor:start], np.frombuffer(replacement, np.uint8)]
                offsets += [
                    char_starts[cursor:start],
                    np.full(len(replacement), start, np.int32),
                ]
                cursor = end
        content_start = 0
        while (
            match := matches.get(
                content_start,
                (
                    content_start + 1,
                    source[content_start : content_start + 1].tobytes(),
                ),
            )
        )[1] == b" ":
            content_start = match[0]
        return (
            np.concatenate([*chunks, source[cursor:]]),
            np.concatenate([*offsets, char_starts[cursor:]]),
            content_start,
        )


def _collapse_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop leading spaces and spaces that continue a run started by an earlier source character."""
    is_space = data == SPACE
    run_starts = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    is_extra_space = is_space & (
        (run_starts == 0) | (offsets.take(run_starts, mode="clip") != offsets)
    )
    return data[~is_extra_space], offsets[~is_extra_space]
