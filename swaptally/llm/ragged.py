"""Ragged arrays (one numeric list per document) backed by flat NumPy arrays, and word hashing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a deterministic pseudo-random permutation of uint64."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split `values` into rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_bytes(
        cls, column: pa.Array, dtype: np.dtype | str = np.uint8
    ) -> RaggedArray:
        """Read each string or binary value as a row of `dtype` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        """Length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """Row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @cached_property
    def positions(self) -> np.ndarray:
        """Index of each value within its row."""
        return ragged_arange(self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each row to the values where `mask` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices."""
        selected = RaggedArray.of_sizes(self.values, self.sizes[indices])
        shifts = np.repeat(
            self.offsets[indices] - selected.offsets[:-1], selected.sizes
        )
        return selected.holding(self.values[shifts + np.arange(len(shifts))])

    def lagged(self, lag: int) -> np.ndarray:
        """Return the values shifted right by `lag` positions within each row, padded with 0."""
        shifted = np.roll(self.values, lag)
        for position in range(lag):
            shifted[self.offsets[:-1][self.sizes > position] + position] = 0
        return shifted

    def sums(self, dtype: np.dtype | None = None) -> np.ndarray:
        """Return the sum of each row."""
        totals = np.zeros(len(self), dtype or self.values.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array, which Spark transfers much faster than lists."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of `np.arange(size)` for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Compute a 64-bit hash of every word in each text, after ASCII lowercasing.

    Words are delimited by ASCII whitespace. They are read in 8-byte blocks directly from the
    Arrow buffer, which avoids creating a Python object per word.
    """
    padded = RaggedArray.from_bytes(
        pc.binary_join_element_wise("", pc.ascii_lower(texts), " ")
    )
    data = np.concatenate([padded.values, np.full(8, ord(" "), np.uint8)])
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        mixed = mix64(blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
        return mix64(mixed + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, tail_counts)
    tail_offsets = 8 * (ragged_arange(tail_counts) + 1)
    tail_hashes = hash_blocks(
        starts[word_idx] + tail_offsets, lengths[word_idx] - tail_offsets
    )
    hashes[long_word_idx] += RaggedArray.of_sizes(tail_hashes, tail_counts).sums()
    return RaggedArray(hashes, np.searchsorted(starts, padded.offsets))


def lookup_indices(values: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each value's index in `vocabulary`, or `len(vocabulary)` if it is not found."""
    return (
        pc.index_in(values, value_set=pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
    )
