"""Ragged arrays: variable-length sequences, one per row of an Arrow batch, stored in a single flat array."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An n-gram key is built by rotating it left by this many bits and XOR-ing in the next hash.
KEY_ROTATION = 21


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: str) -> "Ragged":
        """Create a zero-copy view of a string or binary column as ``dtype``. The column must not contain nulls."""
        if not len(column):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offset_type = (
            np.int64
            if column.type in (pa.large_binary(), pa.large_string())
            else np.int32
        )
        bounds = np.frombuffer(offsets, offset_type, column.offset + len(column) + 1)[
            column.offset :
        ].astype(np.int64)
        values = np.frombuffer(data[bounds[0] : bounds[-1]], dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 because Spark longs are signed."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    def __getitem__(self, run: int) -> np.ndarray:
        return self.values[self.bounds[run] : self.bounds[run + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @cached_property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return concat_ranges(0, self.sizes)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.bounds)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return per-row sums of a numeric or boolean array aligned with ``self.values``."""
        totals = np.zeros(
            len(self), np.float64 if values.dtype.kind == "f" else np.int64
        )
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[row_indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.bounds[row_indices], sizes)], sizes
        )

    def padded(
        self,
        value: np.generic,
        before: np.ndarray | int = 0,
        after: np.ndarray | int = 0,
    ) -> "Ragged":
        """Pad each row with ``before`` leading and ``after`` trailing copies of ``value``."""
        sizes = self.sizes + before + after
        result = Ragged.of_sizes(np.full(sizes.sum(), value, self.values.dtype), sizes)
        result.values[concat_ranges(result.bounds[:-1] + before, self.sizes)] = (
            self.values
        )
        return result

    def ngrams(self, n: int) -> "Ragged":
        """Return one hash key per n-gram in each row. The values must already be hashes."""
        if n == 1:
            return self
        count = max(len(self.values) - n + 1, 0)
        keys = self.values[:count]
        for offset in range(1, n):
            keys = (keys << np.uint64(KEY_ROTATION)) | (
                keys >> np.uint64(64 - KEY_ROTATION)
            )
            keys ^= self.values[offset : offset + count]
        sizes = np.maximum(self.sizes - n + 1, 0)
        within_row = np.ones(len(self.values), bool)
        within_row[concat_ranges(self.bounds[:-1] + sizes, self.sizes - sizes)] = False
        return Ragged.of_sizes(keys[within_row[:count]], sizes)

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def distinct(self) -> "Ragged":
        return self.tally()[0]
