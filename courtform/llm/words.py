"""Vectorised word splitting and hashing for batches of UTF-8 encoded texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash

from courtform.llm.ragged import Ragged, lengths_to_offsets, span_indexes

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 40
_IDS_PER_SLOT = 4


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mix in which every input bit affects every output bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace (space, or tab through carriage return)."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    is_upper = (texts.values >= 65) & (texts.values <= 90)
    return Ragged(texts.values | (is_upper.view(np.uint8) << 5), texts.offsets)


def decode_utf8(texts: Ragged) -> list[str]:
    """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.to_binary().to_numpy(zero_copy_only=False)
    ]


def to_code_points(strings: list[str]) -> Ragged:
    """Return the Unicode code points of each string."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return Ragged(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
        lengths_to_offsets(lengths),
    )


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``. Text ``i`` contains the words in the range ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Ragged) -> "Words":
        """Split each text into words on ASCII whitespace."""
        is_word_byte = ~is_space(texts.values)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        return cls(
            texts.values, starts, ends - starts, np.searchsorted(starts, texts.offsets)
        )

    def spellings(self, indices: np.ndarray) -> Ragged:
        """Return the bytes of the words at ``indices``."""
        lengths = self.lengths[indices]
        return Ragged(
            self.data[span_indexes(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of every word, grouped by text. Hashes are stable across machines."""
        windows = sliding_uint64(self.data)
        first_chunk = (
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        hashes = splitmix64(first_chunk + self.lengths.astype(np.uint64) * GOLDEN_RATIO)
        long_words = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[long_words] - offset
            chunk = (
                windows[self.starts[long_words] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[long_words] = splitmix64(hashes[long_words] + chunk)
            long_words = long_words[remaining > 8]
        hashes[long_words] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings(long_words)),
            np.uint64,
            len(long_words),
        )
        return Ragged(hashes, self.offsets)


class WordTokenCache:
    """A direct-mapped cache of token ids keyed by 64-bit word hash, so that only cache misses have to be encoded.

    Memory use is fixed: a slot collision evicts the existing entry, and the cache is cleared when the id buffer fills.
    """

    def __init__(self, vocabulary_size: int, slot_bits: int):
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(
            1 << slot_bits,
            [("hash", np.uint64), ("start", np.int32), ("count", np.int32)],
        )
        self._ids = np.empty(
            _IDS_PER_SLOT << slot_bits, np.min_scalar_type(vocabulary_size)
        )
        self._used = 0

    def encode(self, words: Words, encode_words: Callable[[Ragged], Ragged]) -> Ragged:
        """Return the concatenated int32 token ids of each text. ``encode_words`` must be the same in every call."""
        hashes = words.hashes().values
        entries = self._slots.take(self._slot_of(hashes))
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_ids = encode_words(words.spellings(misses[first_indices]))

        new_entries = np.empty(len(new_hashes), self._slots.dtype)
        new_entries["hash"], new_entries["count"] = new_hashes, new_ids.lengths
        new_entries["start"] = self._used + new_ids.offsets[:-1]
        entries[misses] = new_entries[inverse]
        ids = self._remember(new_entries, new_ids.values)
        counts = entries["count"].astype(np.int64)
        return Ragged(
            ids[span_indexes(entries["start"], counts)].astype(np.int32),
            lengths_to_offsets(counts)[words.offsets],
        )

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def _remember(self, entries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Insert new entries, or clear the cache if they don't fit. Return the id buffer for old and new entries."""
        used = self._used
        if used + len(ids) > len(self._ids):
            self._slots.fill(0)
            self._used = 0
            return np.concatenate([self._ids[:used], ids])
        self._used += len(ids)
        self._ids[used : self._used] = ids
        self._slots[self._slot_of(entries["hash"])] = entries
        return self._ids
