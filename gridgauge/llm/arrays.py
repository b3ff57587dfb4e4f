"""Flat NumPy representations of Arrow batches, for vectorized processing of words and tokens."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 512 * 1024
_ROW_OVERHEAD_BYTES = 256


class Ragged(NamedTuple):
    """A ragged array stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes) -> "Ragged":
        """Split flat values into rows of the given sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Build a ragged array from the rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_binary(cls, column: pa.Array, dtype="u1") -> "Ragged":
        """View each string or binary value as a row of ``dtype``. Values must not be null."""
        large_binary = column.cast(pa.large_binary())
        _, offsets, data = large_binary.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(large_binary) + 1, large_binary.offset * 8
        )
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def reduce(self, ufunc: np.ufunc, operands: np.ndarray) -> np.ndarray:
        """Reduce integer ``operands`` (one per value) within each row. Empty rows yield 0."""
        non_empty = self.sizes > 0
        result = np.zeros(len(non_empty), np.int64)
        result[non_empty] = ufunc.reduceat(
            operands, self.bounds[:-1][non_empty], dtype=np.int64
        )
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's sorted distinct values and their counts within the row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.bounds] = True
        return Ragged(values, self.bounds).where(is_run_start[:-1]), np.diff(
            np.flatnonzero(is_run_start)
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the cumulative sum of the sizes, with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of roughly ``chunk_bytes`` each, to limit a task's memory usage."""
    row_bytes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(row_bytes)[:-1] // chunk_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split each batch into ``chunks`` based on the byte size of column ``by``."""
    for batch in batches:
        for chunk in chunks(batch[by]):
            yield batch[chunk]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk].fill_null("")) for chunk in chunks(texts)]
        )

    return arrow_udf(apply, return_type)
