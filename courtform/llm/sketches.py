"""Vectorized shingling, fast similarity sketches and exact set comparisons for batches of texts."""

import numpy as np

from courtform.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    find_run_starts,
    span_indexes,
)
from courtform.llm.words import GOLDEN_RATIO, Words, lower_ascii, splitmix64

_EMPTY_BIN = np.uint64((1 << 64) - 1)
_VALUE_BITS = 48
_MATRIX_COLUMNS = 4096


def build_shingle_sets(texts: Ragged, words_per_shingle: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, after lowercasing ASCII letters.

    A text shorter than ``words_per_shingle`` yields one shingle, and a text with no words yields none.
    """
    word_hashes = Words.split(lower_ascii(texts)).hashes()
    padded = word_hashes.framed(after=[0] * (words_per_shingle - 1))
    hashes = np.zeros(max(len(padded.values) - words_per_shingle + 1, 0), np.uint64)
    for offset in range(words_per_shingle):
        hashes *= GOLDEN_RATIO
        hashes += padded.values[offset : offset + len(hashes)]
    counts = np.maximum(
        word_hashes.lengths - words_per_shingle + 1, np.minimum(word_hashes.lengths, 1)
    )
    shingles = Ragged(
        hashes[span_indexes(padded.offsets[:-1], counts)], lengths_to_offsets(counts)
    )
    for row in shingles:
        row.sort()
    is_distinct = np.zeros(len(shingles.values) + 1, bool)
    is_distinct[find_run_starts(shingles.values)] = is_distinct[shingles.offsets] = True
    return shingles.keep(is_distinct[:-1])


def fast_similarity_sketches(sets: Ragged, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each set (Dahlgaard, Knudsen and Thorup, 2017).

    In each of the first ``size`` rounds, every element is hashed to a bin and a value, and each bin keeps the minimum
    value from the earliest round. In each of the next ``size`` rounds, all elements go to a single bin, which
    guarantees that a non-empty set has no empty bins. A set is finished once all its bins are filled, typically after
    one round for large sets. Two sketches match in a coordinate with probability equal to the sets' Jaccard
    similarity, and the number of matches satisfies Chernoff bounds.
    """
    sketches = np.full((len(sets), size), _EMPTY_BIN)
    unfilled = np.flatnonzero(sets.lengths)
    for round_number in range(2 * size):
        if not len(unfilled):
            break
        elements = sets.take(unfilled)
        hashes = splitmix64(
            elements.values ^ splitmix64(np.array([round_number + 1], np.uint64))
        )
        if round_number < size:
            bins = ((hashes >> np.uint64(_VALUE_BITS)).view(np.int64) * size) >> (
                64 - _VALUE_BITS
            )
        else:
            bins = round_number - size
        values = hashes & np.uint64((1 << _VALUE_BITS) - 1) | np.uint64(
            round_number << _VALUE_BITS
        )
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(unfilled * size, elements.lengths) + bins,
            values,
        )
        unfilled = unfilled[(sketches[unfilled] == _EMPTY_BIN).any(axis=1)]
    return sketches


def compute_lsh_buckets(sketches: np.ndarray, num_bands: int) -> Ragged:
    """Hash each band of each sketch to a signed 64-bit bucket. Seeding by band index keeps the bands separate."""
    buckets = np.tile(np.arange(num_bands, dtype=np.uint64), (len(sketches), 1))
    for coordinates in np.hsplit(sketches, sketches.shape[1] // num_bands):
        buckets = splitmix64(buckets * GOLDEN_RATIO + coordinates)
    return Ragged(
        buckets.reshape(-1).view(np.int64), np.arange(len(sketches) + 1) * num_bands
    )


def meets_jaccard_threshold(
    overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether each intersection is at least ``percent`` percent of the union, using exact integer arithmetic."""
    return 100 * overlaps >= percent * (sizes + other_sizes - overlaps)


def pairwise_intersection_sizes(left_sets: Ragged, right_sets: Ragged) -> np.ndarray:
    """Return the row-wise intersection sizes of ``left_sets`` and ``right_sets``."""
    overlaps = (
        len(np.intersect1d(left, right, assume_unique=True))
        for left, right in zip(left_sets, right_sets)
    )
    return np.fromiter(overlaps, np.int64, len(left_sets))


def intersection_size_matrix(
    sets: Ragged, row_indices: np.ndarray, column_indices: np.ndarray
) -> np.ndarray:
    """Compute all intersection sizes between two selections of ``sets`` by multiplying incidence matrices."""
    order = np.argsort(sets.values)
    inverted_index = Ragged(
        sets.owners()[order], np.append(find_run_starts(sets.values[order]), len(order))
    )
    shared_elements = np.flatnonzero(inverted_index.lengths > 1)
    overlaps = np.zeros((len(row_indices), len(column_indices)), np.int64)
    for start in range(0, len(shared_elements), _MATRIX_COLUMNS):
        postings = inverted_index.take(shared_elements[start : start + _MATRIX_COLUMNS])
        incidence = np.zeros((len(sets), len(postings)), np.float32)
        incidence[postings.values, postings.owners()] = 1
        overlaps += (incidence[row_indices] @ incidence[column_indices].T).astype(
            np.int64
        )
    return overlaps


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge per node, linking it to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while ((edge_roots := roots[endpoints.reshape(2, -1)])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return nodes, nodes[roots]
