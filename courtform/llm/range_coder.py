"""An adaptive context-mixing range coder for one block of token ids.

The probability of an id is a weighted sum of three predictions: its frequency so far (order 0), and the ids that
followed the previous id (order 1) and the previous two ids (order 2). The weights are learned from each order's hit
rate at the current confidence levels. A block is split into *lanes* that share the model and advance in lockstep, so
each NumPy operation codes thousands of ids. Only integer arithmetic is used, and the model is reset for every block.

Block layout, in little-endian 32-bit words: the magic number ``CMR1``, the id count, the lane count, the alphabet size,
the CRC-32 of the ids, the code word count of each lane, the code words, and the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from courtform.llm.ragged import lengths_to_offsets

MAGIC = b"CMR1"
MAX_ALPHABET_SIZE = 1 << 19
IDS_PER_LANE = 512

_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 10
_CONTEXT_BITS = 20
_TOTAL_BITS = np.uint64(_FREQUENCY_BITS + _WEIGHT_BITS)
_WORD_BITS = np.uint64(32)
_WORD = np.uint64(1 << 32)
_REFRESH_STEPS = 64


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, corrupted or in an unrecognized format."""


class _ContextMixingModel:
    """Adaptive model, updated identically by the encoder and decoder. Two-row arrays hold order 1, then order 2."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._alphabet = alphabet_size
        self._id_counts = np.zeros(alphabet_size, np.int64)
        self._outcome_counts = np.tile(np.array([8, 1, 1], np.int64), (32, 1))
        # Each context's entry is packed as (predicted id << 2) | confidence, with a confidence from 0 to 3.
        self._entries = np.zeros(alphabet_size + (1 << _CONTEXT_BITS), np.int32)
        self._contexts = np.zeros((2, num_lanes), np.int64)
        self._contexts[1] = alphabet_size
        self._steps = 0
        self._new_ids = []
        self._new_outcomes = []
        self._refresh()

    def predict(self) -> None:
        """Look up each lane's two predicted ids and the mixing weights of the three orders."""
        entries = self._entries.take(self._contexts)
        self._guesses, self._confidence = entries >> 2, entries & 3
        self._states = (
            self._confidence[0] * 8
            + self._confidence[1] * 2
            + (self._guesses[0] == self._guesses[1])
        )
        self._base_weight = self._base_weights.take(self._states)
        self._guess_mass = self._guess_masses.take(self._states, axis=1)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the interval for each lane's id in the mixed cumulative distribution."""
        mass_below = self._guess_mass * (self._guesses < ids)
        hit_mass = self._guess_mass * (self._guesses == ids)
        start = (
            self._base_weight * self._starts.take(ids) + mass_below[0] + mass_below[1]
        )
        width = (
            self._base_weight * self._frequencies.take(ids) + hit_mass[0] + hit_mass[1]
        )
        return start.astype(np.uint64), width.astype(np.uint64)

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target value.

        Subtracting the probability mass of the two predictions reduces this to an order-0 table lookup.
        """
        if self._id_table is None:
            self._id_table = np.repeat(
                np.arange(self._alphabet, dtype=np.int32), self._frequencies
            )
        guess_starts = self._base_weight * self._starts.take(self._guesses)
        first_is_greater = self._guesses[0] > self._guesses[1]
        guess_starts[0] += self._guess_mass[1] * first_is_greater
        guess_starts[1] += self._guess_mass[0] * ~first_is_greater
        mass_below = np.minimum(np.maximum(targets - guess_starts, 0), self._guess_mass)
        return self._id_table.take(
            (targets - mass_below[0] - mass_below[1]) // self._base_weight, mode="clip"
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's id. If several lanes share a context, the last write wins."""
        hits = self._guesses == ids
        confidence = np.minimum(self._confidence + hits + hits - 1, 3)
        self._entries.put(
            self._contexts,
            np.where(confidence < 0, ids << 2, self._guesses << 2 | confidence),
        )
        bigram_hashes = (self._contexts[0] * 0x9E3779B1 + ids) * 0x85EBCA6B
        self._contexts[1] = self._alphabet + (
            bigram_hashes >> 12 & (1 << _CONTEXT_BITS) - 1
        )
        self._contexts[0] = ids
        self._new_ids.append(ids)
        self._new_outcomes.append(self._states * 3 + (hits[0] | hits[1]) + hits[1])
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()

    def _refresh(self) -> None:
        if self._new_ids:
            self._id_counts += np.bincount(
                np.concatenate(self._new_ids), minlength=self._alphabet
            )
            self._outcome_counts += np.bincount(
                np.concatenate(self._new_outcomes), minlength=96
            ).reshape(32, 3)
            self._new_ids, self._new_outcomes = [], []
        self._frequencies = _quantize_counts(64 * self._id_counts + 1, _FREQUENCY_BITS)
        self._starts, self._id_table = (
            lengths_to_offsets(self._frequencies).astype(np.int32),
            None,
        )
        weights = _quantize_counts(self._outcome_counts, _WEIGHT_BITS).T.copy()
        self._base_weights, self._guess_masses = (
            weights[0],
            weights[1:] << _FREQUENCY_BITS,
        )


def _quantize_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale ``counts`` to positive integers that sum to at most ``2 ** bits`` along the last axis."""
    scale = (1 << bits) - counts.shape[-1]
    return (1 + counts * scale // counts.sum(axis=-1, keepdims=True)).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids in ``[0, MAX_ALPHABET_SIZE)`` into an independently decodable block."""
    alphabet_size = int(ids.max(initial=0)) + 1
    if ids.min(initial=0) < 0 or alphabet_size > MAX_ALPHABET_SIZE:
        raise ValueError(f"Ids must lie from 0 to {MAX_ALPHABET_SIZE - 1}")
    num_lanes = max(1, -(-len(ids) // IDS_PER_LANE))
    num_steps = -(-len(ids) // num_lanes)
    ids_by_step = (
        np.pad(ids.astype(np.int32), (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )

    model = _ContextMixingModel(alphabet_size, num_lanes)
    low, range_size = np.zeros(num_lanes, np.uint64), np.full(
        num_lanes, (1 << 64) - 1, np.uint64
    )
    carry, code_buffer = np.zeros(num_lanes, bool), np.zeros(
        num_lanes * (num_steps + 2), np.uint64
    )
    lane_offsets = np.arange(num_lanes) * (num_steps + 2)
    cursor = lane_offsets.copy()

    def emit_word(lanes: np.ndarray) -> None:
        code_buffer[cursor[lanes]] = (low[lanes] >> _WORD_BITS) + carry[lanes] * _WORD
        cursor[lanes] += 1
        carry[lanes] = False
        low[lanes] <<= _WORD_BITS
        range_size[lanes] <<= _WORD_BITS

    for step_ids in ids_by_step:
        model.predict()
        start, width = model.interval(step_ids)
        scale = range_size >> _TOTAL_BITS
        start *= scale
        low += start
        carry |= low < start
        np.multiply(scale, width, out=range_size)
        emit_word(np.flatnonzero(range_size < _WORD))
        model.learn(step_ids)
    for _ in range(2):
        emit_word(np.arange(num_lanes))

    word_counts = cursor - lane_offsets
    words = code_buffer.reshape(num_lanes, -1)[
        np.arange(num_steps + 2) < word_counts[:, None]
    ]
    while len(overflow_idx := np.flatnonzero(words >= _WORD)):
        words[overflow_idx] -= _WORD
        words[overflow_idx - 1] += np.uint64(1)
    header = struct.pack(
        _HEADER_FORMAT,
        MAGIC,
        len(ids),
        num_lanes,
        alphabet_size,
        zlib.crc32(ids.astype("<u4")),
    )
    body = header + word_counts.astype("<u4").tobytes() + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if the bytes or decoded ids fail their checksum."""
    body = memoryview(block)[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if len(body) < _HEADER_BYTES or body[:4] != MAGIC or zlib.crc32(body) != checksum:
        raise CorruptBlockError("The block's bytes do not match their checksum")
    _, num_ids, num_lanes, alphabet_size, ids_checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    word_counts, words = np.split(
        np.frombuffer(body, "<u4", offset=_HEADER_BYTES), [num_lanes]
    )

    model = _ContextMixingModel(alphabet_size, num_lanes)
    cursor = lengths_to_offsets(word_counts)[:-1] + 2
    code_offset = words[cursor - 2].astype(np.uint64) << _WORD_BITS | words[cursor - 1]
    range_size = np.full(num_lanes, (1 << 64) - 1, np.uint64)
    ids_by_step = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for step_ids in ids_by_step:
        model.predict()
        scale = range_size >> _TOTAL_BITS
        step_ids[:] = model.id_at((code_offset // scale).astype(np.int32))
        start, width = model.interval(step_ids)
        code_offset -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _WORD)
        code_offset[renorm_lanes] = code_offset[
            renorm_lanes
        ] << _WORD_BITS | words.take(cursor[renorm_lanes], mode="clip")
        range_size[renorm_lanes] <<= _WORD_BITS
        cursor[renorm_lanes] += 1
        model.learn(step_ids)
    ids = ids_by_step.T.ravel()[:num_ids]
    if zlib.crc32(ids.astype("<u4")) != ids_checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return ids
