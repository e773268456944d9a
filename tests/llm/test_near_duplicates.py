"""Tests for similarity sketches, connected components and near-duplicate grouping against brute force."""

import random

import numpy as np
import pytest

from courtform import runtime
from courtform.llm import near_duplicates
from courtform.llm.components import connected_components
from courtform.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from courtform.llm.ragged import Ragged
from courtform.llm.sketches import compute_lsh_buckets, fast_similarity_sketches
from courtform.llm.workspace import workspace
from courtform.runtime import create_small_df
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text


def make_numbered_text(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_near_duplicate_texts():
    """Build near-threshold variants, a transitive chain, pairs at and below the threshold, duplicates and boilerplate."""
    rng = random.Random(0)
    base_words = generate_text("base", 120).split()

    def make_variant():
        edit_positions = rng.sample(range(5, 120, 9), rng.randint(2, 5))
        return " ".join(
            f"edit{rng.randrange(2)}" if i in edit_positions else word
            for i, word in enumerate(base_words)
        )

    texts = [make_variant() for _ in range(120)] + [
        make_numbered_text("chain", 8 * step, 8 * step + 100) for step in range(25)
    ]
    texts += [
        make_numbered_text("on", 0, 103),
        make_numbered_text("on", 0, 83),
        make_numbered_text("under", 0, 103),
        make_numbered_text("under", 0, 82),
    ]
    texts += [generate_text("copy", 50)] * 40 + [
        f"{generate_text('boilerplate', 70)} {generate_text(seed, 30)}"
        for seed in range(40)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nwords",
        "É",
        "é",
        "la " * 4,
        "la " * 400,
    ]
    texts += [
        generate_text("long", 160_000),
        generate_text("long", 150_000),
        f"{generate_text('long', 100_000)} {generate_text('end', 60_000)}",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [5, 50, 1000])
def test_sketches_fill_every_coordinate_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(0).integers(2**63, size=(300, size)).tolist()
    full_sets, subsets = (
        Ragged.from_rows([row[start:] for row in elements], np.uint64)
        for start in (0, size // 5)
    )
    full_sketches = fast_similarity_sketches(full_sets, 128)
    subset_sketches = fast_similarity_sketches(subsets, 128)
    match_rate = (full_sketches == subset_sketches).mean(axis=1)
    assert (
        full_sketches.max() < 2**63
        and match_rate.mean() == pytest.approx(0.8, abs=0.01)
        and match_rate.std() < 0.04
    )
    assert all(
        set(left) & set(right)
        for left, right in zip(
            compute_lsh_buckets(full_sketches, 32),
            compute_lsh_buckets(subset_sketches, 32),
        )
    )


def test_single_element_set_fills_every_sketch_coordinate():
    assert (
        fast_similarity_sketches(
            Ragged.from_rows([[n] for n in range(50)], np.uint64), 128
        ).max()
        < 2**63
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (None, 3),
        (500, 100),
    ]
    with workspace(spark, "test") as scratch_space:
        components_df = connected_components(
            create_small_df(spark, edges, "one long, other long"), scratch_space
        )
        assert_same_rows(
            components_df,
            [(node, 0) for node in range(1, 60)]
            + [(n, 100) for n in (*range(101, 400), 500)],
        )


@pytest.mark.parametrize("as_on_a_large_table", [False, True])
def test_groups_match_all_pairs_comparison(corpus, monkeypatch, as_on_a_large_table):
    if as_on_a_large_table:
        monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    texts = make_near_duplicate_texts()
    config = SimilarityConfig(
        words_per_shingle=4, tile_side=7 if as_on_a_large_table else 512
    )
    groups_df = near_duplicate_groups(corpus(texts), config)
    assert_same_rows(
        groups_df, plain.find_near_duplicate_groups(dict(enumerate(texts)), 4)
    )


def test_near_identical_texts_and_boilerplate_skip_tiled_comparison(
    corpus, monkeypatch
):
    monkeypatch.delattr(near_duplicates, "_tile_links")
    texts = [f"{generate_text('copy', 100)} own{number}" for number in range(300)]
    texts += [
        f"{generate_text('boilerplate', 85)} {make_numbered_text(f'own{number}-', 0, 15)}"
        for number in range(300)
    ]
    deduplicated_df = near_duplicate_groups(corpus(texts)).filter("kept")
    assert_same_rows(deduplicated_df.select("doc_id"), [(0,), *zip(range(300, 600))])


def test_deduplication_keeps_one_unmodified_row_per_group(corpus):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    df = corpus(
        [text, text, f"{text} more", other_text, other_text, None, "", text],
        [5, 5, 9, 3, 1, 6, 7, None],
    )
    expected = [(5, text), (1, other_text), (6, None), (7, ""), (None, text)]
    assert_same_rows(
        drop_near_duplicates(df),
        [(*row, *["theirs"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_empty_input_returns_no_groups(corpus):
    assert near_duplicate_groups(corpus([])).isEmpty()
