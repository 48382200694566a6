"""Ragged arrays: variable-length rows in one flat array, so a task can process a whole batch per NumPy call."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    The offsets run from 0 to ``len(values)``.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> "Ragged":
        return cls.of_sizes(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def decompress(cls, column: pa.Array | pa.ChunkedArray, dtype: type) -> "Ragged":
        """Decompress a column produced by :meth:`compress`."""
        codec = zstandard.ZstdDecompressor()
        itemsize = np.dtype(dtype).itemsize
        planes = [
            np.frombuffer(codec.decompress(row), np.uint8).reshape(itemsize, -1)
            for row in column.to_pylist()
        ]
        values = np.concatenate(planes, axis=1).T.ravel().view(dtype)
        return cls.of_sizes(values, [row.shape[1] for row in planes])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[row_indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[row_indices], sizes)], sizes
        )

    def cut_before(self, mask: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Split rows before each value where ``mask`` is true.

        Returns the non-empty chunks and the offsets that regroup them into the original rows.
        """
        is_boundary = np.append(mask, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(self.values, boundaries), np.searchsorted(
            boundaries, self.offsets
        )

    def join_rows(self, offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``offsets`` into one row."""
        return Ragged(self.values, self.offsets[offsets])

    def substitute(self, lookup_table: "Ragged") -> "Ragged":
        """Replace each value with the row of ``lookup_table`` at that index."""
        return lookup_table.take(self.values).join_rows(self.offsets)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def compress(self) -> pa.Array:
        """Compress each row into one binary value, grouping bytes by significance so small numbers compress well."""
        codec = zstandard.ZstdCompressor(level=1)
        value_bytes = self.values.view(np.uint8).reshape(-1, self.values.itemsize)
        return pa.array(
            [
                codec.compress(row.T.tobytes())
                for row in Ragged(value_bytes, self.offsets)
            ],
            pa.binary(),
        )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    indices = np.repeat(starts + sizes - np.cumsum(sizes), sizes)
    indices += np.arange(len(indices))
    return indices
