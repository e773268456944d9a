"""Tests for repeated-passage removal against a brute-force count of every byte window."""

import random

import pytest

from courtform import runtime
from courtform.llm import repeated_passages
from courtform.llm.repeated_passages import (
    apply_span_removal,
    drop_repeated_passages,
    remove_repeated_spans,
    repeated_spans,
)
from courtform.llm.suffix_index import SuffixIndex, sample_suffixes
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text

MIN_SPAN_LENGTH = 48


def make_overlapping_texts():
    """Build excerpts of a few sources with lengths around ``MIN_SPAN_LENGTH``, periodic texts and shared boilerplate."""
    rng = random.Random(0)
    sources = [generate_text(seed, 60) for seed in range(6)] + [
        "".join(rng.choices("a\x00", k=300))
    ]

    def sample_excerpt():
        start = rng.randrange(200)
        return rng.choice(sources)[
            start : start + rng.randrange(MIN_SPAN_LENGTH - 20, MIN_SPAN_LENGTH + 30)
        ]

    texts = [
        "".join(
            sample_excerpt() + rng.choice(["", "|", "é"])
            for _ in range(rng.randrange(4))
        )
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(seed, seed % 9)}Subscribe to our made-up newsletter!{generate_text(-seed, 5)}"
        for seed in range(60)
    ]
    texts += [
        "x" * MIN_SPAN_LENGTH,
        "y" * (MIN_SPAN_LENGTH + 1),
        "<" + "z" * 5000 + ">",
        "abc" * 200,
        "pq" * 24 + "p",
        "uv" * 25,
    ]
    text_to_split = generate_text("halves", 20)
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        text_to_split[:30],
        text_to_split[30:60],
        text_to_split,
        "short twin",
        "short twin",
    ]


def assert_matches_brute_force(result_df, texts, ids):
    actual = [
        (row.doc_id, row.text, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]
    expected = plain.without_repeats(texts, MIN_SPAN_LENGTH)
    assert_same_rows(
        actual,
        [
            (*row, tuple(spans), kept_bytes)
            for *row, (spans, kept_bytes) in zip(ids, texts, expected)
        ],
    )


@pytest.mark.parametrize("as_on_a_large_table", [False, True])
def test_removes_exactly_the_repeated_bytes(corpus, monkeypatch, as_on_a_large_table):
    if as_on_a_large_table:
        monkeypatch.setattr(repeated_passages, "GROUP_SIZE_BOUNDS", (2, 2))
        monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    texts = [
        *make_overlapping_texts(),
        generate_text("row", 30),
        generate_text("row", 30),
        generate_text("long", 200_000) + generate_text(0, 60),
    ]
    ids = [None, None, 7, 7, *range(10, len(texts) + 3), 1, 1, 2]
    assert_matches_brute_force(
        remove_repeated_spans(corpus(texts, ids), MIN_SPAN_LENGTH, batches=3),
        texts,
        ids,
    )


def test_incremental_index_merges_equal_sized_levels(spark, corpus, tmp_path):
    texts = make_overlapping_texts()
    df, level_sizes = corpus(texts), []
    for batch in range(5):
        index = SuffixIndex.open(spark, str(tmp_path), MIN_SPAN_LENGTH)
        index = index.add(
            sample_suffixes(df.filter(f"doc_id % 5 = {batch}"), MIN_SPAN_LENGTH)
        )
        level_sizes.append([stop - start for start, stop in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    for file in index.suffixes().inputFiles():
        prefixes = [row.prefix for row in spark.read.parquet(file).collect()]
        assert prefixes == sorted(prefixes)
    assert_matches_brute_force(
        apply_span_removal(df, repeated_spans(df, index)), texts, range(len(texts))
    )


def test_removal_respects_utf8_boundaries_and_preserves_columns(corpus):
    passage = generate_text("shared", 20)
    texts = [f"1é{passage}🧬2", f"3©{passage}🏀4", passage, None, "", "clean"]
    cleaned_df = drop_repeated_passages(corpus(texts), MIN_SPAN_LENGTH)
    assert cleaned_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [(0, "12"), (1, "34"), (3, None), (4, ""), (5, "clean")]
    assert_same_rows(
        cleaned_df, [(*row, *["theirs"] * len(CONFLICTING_COLUMNS)) for row in expected]
    )


def test_min_words_also_removes_passages_below_min_bytes_but_keeps_short_quotations(
    corpus,
):
    many_words = " ".join(map(str, range(20)))
    quotation = generate_text("quotation", 9)
    unspaced = generate_text(0, 25).replace(" ", "")
    assert (
        MIN_SPAN_LENGTH <= len(quotation) < 2 * MIN_SPAN_LENGTH <= len(unspaced)
        and len(many_words) < 2 * MIN_SPAN_LENGTH
    )
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in (many_words, quotation, unspaced)
        for delimiter in "<>"
    ]
    cleaned_df = drop_repeated_passages(
        corpus(texts), 2 * MIN_SPAN_LENGTH, min_words=20
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        "<<",
        ">>",
        *texts[2:4],
        "<<",
        ">>",
    ]


def test_handles_empty_input_and_rejects_too_small_min_bytes(corpus):
    assert remove_repeated_spans(corpus([]), batches=1).isEmpty()
    with pytest.raises(ValueError, match="at least 32"):
        remove_repeated_spans(corpus([]), min_bytes=8)
