"""Flat array representation of text batches, for vectorized operations on bytes and words."""

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()
LETTERS = string.ascii_letters.encode()
# Odd multipliers from the SplitMix64 generator, used to mix the bits of a 64-bit hash.
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Lists(NamedTuple):
    """A ragged array of numbers: list `i` is `values[offsets[i]:offsets[i + 1]]`, and offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, arrays: Sequence[np.ndarray], dtype: type) -> "Lists":
        """Build from a sequence of arrays, one per list."""
        return cls(
            np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype),
            lengths_to_offsets([len(x) for x in arrays]),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Lists":
        """Build a zero-copy view of the bytes in a string or binary array. The array must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_arrow(cls, list_array: pa.Array) -> "Lists":
        """Build from a numeric Arrow list array, treating null lists as empty."""
        return cls(
            list_array.flatten().to_numpy(),
            lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the parent list of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the lists."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def holding(self, values: np.ndarray) -> "Lists":
        """Return lists with the same offsets and the given values."""
        return Lists(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values with a boolean mask, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def appended(self, value: int | np.ndarray) -> "Lists":
        """Return a copy with one value appended to each list."""
        return Lists(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Sum each list independently of the others. Empty lists sum to 0."""
        totals = np.zeros((len(self.offsets) - 1, *self.values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def begins_window(self, width: int) -> np.ndarray:
        """Return a mask of the positions where a window of `width` values can start and still fit in its list."""
        return np.arange(len(self.values)) + width <= np.repeat(
            self.offsets[1:], self.lengths
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        buffers = self.offsets.astype(
            np.int64
        ) * self.values.itemsize, np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self.offsets) - 1,
            [None, *map(pa.py_buffer, buffers)],
        )


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words. `codes` holds one list per text, with indices into the batch-local `vocabulary`."""

    codes: Lists
    vocabulary: pa.Array

    def hashes(self) -> Lists:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_list(self.vocabulary)), np.uint64
        )
        return self.codes.holding(vocabulary_hashes[self.codes.values])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list(values: pa.Array) -> list:
    """Convert to a Python list. Several times faster than `to_pylist` for strings and bytes."""
    return values.to_numpy(zero_copy_only=False).tolist()


def build_byte_classes(separators: bytes, apart: bytes = b"") -> np.ndarray:
    """Build the byte class lookup table for `split_words`. Runs of the bytes in `apart` become separate words."""
    byte_classes = np.ones(256, np.uint8)
    byte_classes[list(apart)] = 2
    byte_classes[list(separators)] = 0
    return byte_classes


WHITESPACE_BYTE_CLASSES = build_byte_classes(WHITESPACE)


def split_words(
    texts: Lists,
    byte_classes: np.ndarray = WHITESPACE_BYTE_CLASSES,
    cuts: Sequence[int] | np.ndarray = (),
) -> TokenizedBatch:
    """Tokenize texts by splitting at byte class changes and before each position in `cuts`, dropping separators."""
    class_ids = byte_classes.take(texts.values)
    is_boundary = np.ones(len(class_ids) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[texts.offsets] = True
    is_boundary[np.asarray(cuts, np.int64)] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids.take(boundaries[:-1]) > 0)
    words = (
        Lists(texts.values, boundaries).to_binary().take(word_runs).dictionary_encode()
    )
    return TokenizedBatch(
        Lists(
            words.indices.to_numpy(),
            np.searchsorted(boundaries.take(word_runs), texts.offsets),
        ),
        words.dictionary,
    )


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each word sequence hash with the hash of the next word. The result is order-sensitive."""
    mixed = hashes * HASH_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(31)
    mixed *= HASH_MULTIPLIERS[1]
    mixed += next_hashes
    return mixed


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index into the distinct values, and the distinct values. Uses hashing, not sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)
