"""Brute-force reference implementations of the corpus operators, sharing no code with the library."""

import math
import struct
import zlib
from collections import Counter
from itertools import combinations, groupby

import numpy as np


def id_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def id_checksum(ids):
    return zlib.crc32(id_bytes(ids))


def words(text):
    return (text or "").encode().lower().split()


def find_near_duplicate_groups(texts, shingle_size, threshold_percent=80):
    """Return (doc ID, shingle count, component ID, kept flag) for each document in the dict ``texts``."""
    tokens_by_doc = {doc_id: words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for doc_id, tokens in tokens_by_doc.items()
    }
    component = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        sizes = len(shingles[left]), len(shingles[right])
        overlap = (
            len(shingles[left] & shingles[right])
            if 100 * min(sizes) >= threshold_percent * max(sizes)
            else 0
        )
        if (
            overlap
            and 100 * overlap >= threshold_percent * (sum(sizes) - overlap)
            and component[left] != component[right]
        ):
            min_root, max_root = sorted((component[left], component[right]))
            component = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in component.items()
    ]


def without_repeats(texts, window_size):
    """Remove repeated byte windows and return (removed spans, remaining bytes) for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(raw[i : i + window_size])
        for raw in encoded_texts
        for i in range(len(raw) - window_size + 1)
    )
    results = []
    for raw in encoded_texts:
        removal_mask = bytearray(len(raw))
        for i in range(len(raw) - window_size + 1):
            if counts[hash(raw[i : i + window_size])] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(raw)), removal_mask.__getitem__)
            if is_removed
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                bytes(b for b, is_removed in zip(raw, removal_mask) if not is_removed),
            )
        )
    return results


def compute_unigram_scores(texts, held_out):
    """Return (token count, in-vocabulary token count, total training tokens, log10 probability) for each text."""
    tokens = [[*words(text), None] for text in texts]
    counts = Counter(
        token
        for row, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in row
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (
            len(row),
            sum(t in counts for t in row),
            total,
            math.fsum(math.log10((counts[t] + 0.5) / smoothed_total) for t in row),
        )
        for row in tokens
    ]


def nearest(vectors, query_ids, k):
    """Return (query ID, rank, neighbour ID, cosine similarity) for each query's top ``k`` in the dict ``vectors``."""
    rows = []
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        candidate_ids = [
            vec_id
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        candidates = np.array(
            [vectors[vec_id] for vec_id in candidate_ids], float
        ).reshape(-1, len(query))
        cosines = (candidates * query).sum(axis=1) / np.sqrt(
            (candidates**2).sum(axis=1) * (query**2).sum()
        )
        top_k = sorted(zip((-cosines).tolist(), candidate_ids))[:k]
        rows += [
            (query_id, rank, vec_id, -neg_cosine)
            for rank, (neg_cosine, vec_id) in enumerate(top_k, start=1)
        ]
    return rows


def assert_gapless(placements, capacity):
    """Assert that (sequence, offset, length) rows are contiguous and within capacity; return the sequence count."""
    next_offsets = {}
    for sequence_id, offset, length in sorted(placements):
        assert (
            offset == next_offsets.get(sequence_id, 0) and offset + length <= capacity
        )
        next_offsets[sequence_id] = offset + length
    return len(next_offsets)
