"""Tests for best-fit sequence packing, with the bin-packing planner checked against exhaustive search."""

import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from courtform.llm.bin_patterns import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from courtform.llm.packing import assemble_sequences, pack_documents, pack_pieces
from courtform.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_same_rows, to_row_tuples
from tests.llm import plain
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text


@cache
def fewest_bins(items, capacity, rooms=()):
    if not items:
        return len(rooms)
    candidates = [
        (*rooms[:i], free_space - items[0], *rooms[i + 1 :])
        for i, free_space in enumerate([*rooms, capacity])
    ]
    return min(
        fewest_bins(items[1:], capacity, tuple(sorted(residuals)))
        for residuals in candidates
        if min(residuals) >= 0
    )


def expand_bins(patterns):
    return [
        [size for size, n in pattern.contents for _ in range(n)]
        for pattern in patterns
        for _ in range(pattern.bins)
    ]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng = random.Random(0)
    observed_item_counts = set()
    for _ in range(1500):
        items = [
            rng.randint(rng.choice([1, 6]), rng.choice([14, 24]))
            for _ in range(rng.randrange(10))
        ]
        fixed_patterns, remaining_counts = reduce_by_dominance(Counter(items), 24)
        bins, remaining_items = expand_bins(fixed_patterns), tuple(
            sorted(Counter(remaining_counts).elements(), reverse=True)
        )
        assert sorted(sum(bins, [*remaining_items])) == sorted(items) and all(
            sum(contents) <= 24 for contents in bins
        )
        assert len(bins) + fewest_bins(remaining_items, 24) == fewest_bins(
            tuple(sorted(items, reverse=True)), 24
        )
        observed_item_counts |= set(map(len, bins))
    assert observed_item_counts == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        items, loads = [
            rng.randint(1, rng.choice([5, 30])) for _ in range(rng.randrange(150))
        ], []
        for item in sorted(items, reverse=True):
            best_fit_load = max(
                (load for load in loads if load + item <= 30), default=0
            )
            if best_fit_load:
                loads.remove(best_fit_load)
            loads.append(best_fit_load + item)
        assert sorted(
            map(sum, expand_bins(best_fit_decreasing(Counter(items), 30)))
        ) == sorted(loads)


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(2)
    counts = {size: rng.randrange(10**10 // (size + 300)) for size in range(1, 2049)}
    patterns = pack_histogram(counts, 2048)
    assert sum(len(pattern.contents) for pattern in patterns) < 20 * 2048
    assert 2048 * sum(pattern.bins for pattern in patterns) < 1.001 * sum(
        size * n for size, n in counts.items()
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_splits_and_packs_edge_case_long_and_duplicate_documents(corpus, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 62 + "a",
        "a " * 63 + "a",
        generate_text(0, 20_000),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    pieces_df = pack_documents(
        corpus(texts, doc_ids),
        resolve_tokenizer_path(name),
        end_id=0,
        capacity=64,
        keep_ids=True,
    )
    packed_rows = pieces_df.collect()
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces_df).collect()
    }
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(piece_ids),
            plain.id_checksum(piece_ids),
            piece_ids,
        )
        for doc_id, text in zip(doc_ids, texts)
        for ids in [
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ]
        for start in range(0, len(ids), 64)
        for piece_ids in [ids[start : start + 64]]
    ]
    assert_same_rows(
        [
            (r.doc_id, r.piece, r.start, r.length, r.ids_crc32, r.ids)
            for r in packed_rows
        ],
        expected,
    )
    num_sequences = plain.assert_gapless(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 64
    )
    assert num_sequences <= sum(row.length for row in packed_rows) // 64 + 2
    assert all(
        ids_by_sequence[row.sequence_id][row.offset : row.offset + row.length]
        == row.ids
        for row in packed_rows
    )


def test_packing_of_skewed_lengths_is_independent_of_partitioning(spark):
    length = when(col("id") % 3 == 0, 7).otherwise(col("id") % 50 + 1)
    pieces_df = spark.range(3000).withColumns(
        {
            "length": length,
            **dict.fromkeys([*CONFLICTING_COLUMNS, "offset"], lit("theirs")),
        }
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(pieces_df.repartition(num_partitions), 50, ["id"])
        for num_partitions in (1, 5)
    )
    assert_same_rows(single_partition_df, to_row_tuples(multi_partition_df))
    assert single_partition_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        ("theirs",) * len(CONFLICTING_COLUMNS)
    ]
    plain.assert_gapless(
        to_row_tuples(single_partition_df.select("sequence_id", "offset", "length")), 50
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark, corpus):
    assert pack_documents(
        corpus([]), resolve_tokenizer_path("word_bpe_49k.json"), end_id=0
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(12).withColumn("length", col("id")), 10, ["id"])
