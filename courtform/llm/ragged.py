"""Ragged arrays: variable-length rows stored in one flat NumPy array, used by tasks to process Arrow batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def span_indexes(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes ``start, ..., start + length - 1`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def iter_batch_ranges(
    offsets: np.ndarray, max_values: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` row ranges of at most ``max_values`` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, stop
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_texts(cls, texts: pa.Array) -> "Ragged":
        """Create rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary())
        if binary.null_count:
            binary = binary.fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        """Create a ragged array from an Arrow list array. Null lists become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_rows(
        cls, rows: Sequence[Sequence[int]], dtype: type = np.int32
    ) -> "Ragged":
        """Create a ragged array from Python sequences."""
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype), lengths_to_offsets(lengths)
        )

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of all ``parts``, in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, as floats."""
        return np.bincount(self.owners(), self.values, len(self)).astype(
            np.float64, copy=False
        )

    def take(self, row_indexes: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indexes]
        return Ragged(
            self.values[span_indexes(self.offsets[row_indexes], lengths)],
            lengths_to_offsets(lengths),
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indexes = np.flatnonzero(mask)
        return Ragged(self.values[indexes], np.searchsorted(indexes, self.offsets))

    def framed(self, before: Sequence[int] = (), after: Sequence[int] = ()) -> "Ragged":
        """Prepend ``before`` and append ``after`` to every row."""
        positions = [self.offsets[:-1]] * len(before) + [self.offsets[1:]] * len(after)
        if not positions:
            return self
        new_values = np.tile(np.array([*before, *after], self.values.dtype), len(self))
        values = np.insert(self.values, np.column_stack(positions).ravel(), new_values)
        return Ragged(values, self.offsets + len(positions) * np.arange(len(self) + 1))

    def chunks(self, max_values: int) -> Iterator["Ragged"]:
        """Yield chunks of whole rows with at most ``max_values`` values each. An oversized row gets its own chunk."""
        for start, stop in iter_batch_ranges(self.offsets, max_values):
            offsets = self.offsets[start : stop + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def viewed_as(self, dtype: type | str) -> "Ragged":
        """Reinterpret the underlying buffer as ``dtype``."""
        values = np.ascontiguousarray(self.values).view(dtype)
        return Ragged(values, self.offsets * self.values.itemsize // values.itemsize)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing each row's raw bytes."""
        byte_view = self.viewed_as(np.uint8)
        buffers = [
            None,
            pa.py_buffer(byte_view.offsets),
            pa.py_buffer(byte_view.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
