"""Variable-length arrays stored in one flat array for vectorized NumPy operations."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Row `i` is `values[offsets[i]:offsets[i + 1]]`. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Split the values into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """Build a ragged array from an Arrow list column. Null lists become empty rows."""
        lists = _contiguous(lists)
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(zero_copy_only=False), lengths)

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1") -> Self:
        """Return a view of the bytes of an Arrow string or binary column that has no nulls."""
        column = _contiguous(column).cast(pa.large_binary())
        _, offset_buffer, data = column.buffers()
        byte_offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
            dtype
        )
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter values with a boolean mask, preserving the number of rows."""
        return type(self)(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        sums = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        return sums

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return an Arrow binary column containing the bytes of each row."""
        offset_buffer = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offset_buffer, data]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def _contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
