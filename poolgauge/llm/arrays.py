"""Ragged arrays backed by flat NumPy buffers, with conversions to and from Arrow."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row `i` is `values[offsets[i]:offsets[i + 1]]`. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Build from a numeric Arrow list array. Nulls become empty rows."""
        return cls(column.flatten().to_numpy(), lengths_to_offsets(get_lengths(column)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def concatenate_rows(self, boundaries: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive `boundaries` into one row."""
        return Ragged(self.values, self.offsets[boundaries])

    def as_sets(self) -> "Ragged":
        """Return the distinct values of each row in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.keep(is_first[:-1])

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the size of each list. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def ragged_arange(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build rows of consecutive integers with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def iter_row_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most `max_size` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def iter_slices(column: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield slices of about `target_size` bytes or list elements to bound memory usage."""
    for start, stop in iter_row_ranges(
        lengths_to_offsets(get_lengths(column)), target_size
    ):
        yield column[start:stop]


def translate(data: np.ndarray, table: bytes, dtype: type = np.uint8) -> np.ndarray:
    """Map each byte through a 256-byte lookup table."""
    return np.frombuffer(data.tobytes().translate(table), dtype)
