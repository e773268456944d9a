"""Bit-packed vectors: ``binary`` columns that store each element in the minimum number of bits.

Counts, percentages and ratings have only a few digits, but once scaled or averaged they use a double's full precision
and compress poorly. Storing them as integers and scaling on read greatly reduces shuffle and cache size.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_BITS = 64


class Slot(NamedTuple):
    """Encoding of one vector element, decoded as ``((raw + base) / unit - low) / span``.

    The stored raw value is an integer from 0 to ``top``, or an arbitrary double if ``top`` is None.
    """

    top: int | None = None
    base: int = 0
    unit: int = 1
    low: float = 0.0
    span: float = 1.0

    @property
    def bits(self) -> int:
        """Bit width of the raw value."""
        return WORD_BITS if self.top is None else max(self.top.bit_length(), 1)

    def averaged(self, count: int) -> "Slot":
        """Return a slot that stores the sum of ``count`` raw values and decodes to the mean of their decoded values."""
        return self._replace(
            top=self.top and self.top * count,
            base=self.base * count,
            unit=self.unit * count,
        )


@dataclass(frozen=True)
class Coding:
    """Layout of a bit-packed vector: its ``slots``, their bit offsets (``starts``) and its length in ``words``."""

    slots: list[Slot]
    starts: list[int]
    words: int

    @classmethod
    def of(cls, slots: Iterable[Slot]) -> "Coding":
        """Lay out the slots sequentially, padding so that none crosses a word boundary."""
        slots, starts, end = list(slots), [], 0
        for slot in slots:
            free_bits = -end % WORD_BITS
            starts.append(end if slot.bits <= free_bits else end + free_bits)
            end = starts[-1] + slot.bits
        return cls(slots, starts, max(starts, default=0) // WORD_BITS + 1)

    def __add__(self, other: "Coding") -> "Coding":
        """Return the layout of two vectors whose bytes are concatenated."""
        shifted_starts = [self.words * WORD_BITS + start for start in other.starts]
        return Coding(
            self.slots + other.slots,
            self.starts + shifted_starts,
            self.words + other.words,
        )

    def only(self, indices: Iterable[int]) -> "Coding":
        """Return a layout that reads only the elements at ``indices`` from the same bytes."""
        indices = list(indices)
        return Coding(
            [self.slots[i] for i in indices],
            [self.starts[i] for i in indices],
            self.words,
        )

    def to_json(self) -> str:
        """Serialize the layout to JSON for use in column metadata."""
        return json.dumps([self.slots, self.starts, self.words], separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Coding":
        """Deserialize a layout produced by ``to_json``."""
        slots, starts, words = json.loads(text)
        return cls([Slot(*slot) for slot in slots], starts, words)

    @cached_property
    def is_double(self) -> np.ndarray:
        """Boolean mask of the slots that store a double."""
        return np.array([slot.top is None for slot in self.slots], bool)

    def vectors(self, raw_values: np.ndarray) -> pa.Array:
        """Pack each row of a raw value matrix into a binary vector. The slots must be ordered by bit offset."""
        word_indices, shifts, _ = self._places
        bits = np.where(self.is_double, 0, raw_values).astype(np.int64)
        bits[:, self.is_double] = raw_values[:, self.is_double].view(np.int64)
        bits <<= shifts
        used_words, first_slots = np.unique(word_indices, return_index=True)
        words = np.zeros((len(raw_values), self.words), np.int64)
        words[:, used_words] = np.bitwise_or.reduceat(bits, first_slots, axis=1)
        rows = pa.Array.from_buffers(
            pa.binary(8 * self.words), len(words), [None, pa.py_buffer(words.tobytes())]
        )
        return rows.cast(pa.binary())

    def to_words(self, vectors: pa.Array) -> np.ndarray:
        """Convert an Arrow array of bit-packed vectors to a matrix of 64-bit words."""
        if vectors.null_count:
            raise ValueError("A null vector cannot become a row of a matrix")
        rows = vectors.cast(pa.binary(8 * self.words))
        return np.frombuffer(
            rows.buffers()[1], np.int64, len(rows) * self.words
        ).reshape(len(rows), self.words)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Unpack the raw values from a matrix of words."""
        word_indices, shifts, masks = self._places
        bits = words.take(word_indices, axis=1)
        bits >>= shifts
        bits &= masks
        raw_values = bits.astype(float)
        raw_values[:, self.is_double] = bits[:, self.is_double].view(float)
        return raw_values

    def values(self, words: np.ndarray) -> np.ndarray:
        """Decode a matrix of words into scaled values, with NaN for null elements."""
        base, unit, low, span = self._terms
        values = self.numbers(words)
        values += base
        values /= unit
        values -= low
        values /= span
        return values

    @cached_property
    def _places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        masks = np.array([(1 << slot.bits) - 1 for slot in self.slots], np.uint64)
        return *np.divmod(np.array(self.starts, np.int64), WORD_BITS), masks.view(
            np.int64
        )

    @cached_property
    def _terms(self) -> np.ndarray:
        return np.array(
            [[getattr(slot, name) for slot in self.slots] for name in Slot._fields[1:]],
            float,
        )
