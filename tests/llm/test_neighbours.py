"""Tests for vantage-point tree nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from courtform.llm import vantage_tree
from courtform.llm.neighbours import build_index, find_nearest_neighbours
from courtform.llm.queries import SEARCH_RELAXATION
from courtform.llm.vantage_tree import VantageTree
from courtform.runtime import create_small_df
from tests.compare import assert_same_rows
from tests.llm import plain


def make_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 AS shard", "2 AS rank")


def measure_recall_and_visit_rate(vectors, relaxation, monkeypatch):
    """Return the recall and the fraction of all (query, point) pairs that the search visited."""
    ids = np.arange(len(vectors))
    visit_counts = []
    original_visit = vantage_tree._TopK.visit

    def counting_visit(top_k, rows, start, stop):
        visit_counts.append(len(rows) * (stop - start))
        original_visit(top_k, rows, start, stop)

    with monkeypatch.context() as patch:
        patch.setattr(vantage_tree._TopK, "visit", counting_visit)
        query_rows, neighbour_ids, _ = VantageTree.build(ids, vectors).search(
            ids[:60], vectors[:60], 5, relaxation
        )
    ground_truth = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id, _ in plain.nearest(
            dict(enumerate(vectors)), range(60), 5
        )
    }
    return len(
        ground_truth & set(zip(query_rows.tolist(), neighbour_ids.tolist()))
    ) / len(ground_truth), sum(visit_counts) / (60 * len(vectors))


def test_relaxation_of_one_is_exact_and_higher_relaxation_prunes_more(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(4000, 5))
    (exact_recall, exact_visit_rate), (relaxed_recall, relaxed_visit_rate) = (
        measure_recall_and_visit_rate(vectors, n, monkeypatch) for n in (1, 4)
    )
    assert (
        exact_recall == 1 > relaxed_recall
        and relaxed_visit_rate < exact_visit_rate < 0.3
    )


@pytest.mark.parametrize("spread", [0.3, 100])
def test_configured_relaxation_reaches_90_percent_recall(monkeypatch, spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 64))[rng.integers(40, size=8000)] + rng.normal(
        0, spread, (8000, 64)
    )
    assert (
        measure_recall_and_visit_rate(vectors, SEARCH_RELAXATION, monkeypatch)[0] >= 0.9
    )


def test_sharded_block_search_is_exact_with_duplicate_and_invalid_rows(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(600, 6)).tolist()))
    vectors |= dict.fromkeys(range(0, 600, 3), vectors[0]) | {
        700: [1.0, 2.0],
        701: [2.0, 1.0],
        702: [5.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        *(
            [bad_value, 1, 1, 1, 1, 1]
            for bad_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    df = make_embeddings_df(
        spark,
        [
            *vectors.items(),
            (10, vectors[10]),
            (None, vectors[1]),
            *enumerate(invalid_vectors, 800),
        ],
    )
    query_ids = [*range(0, 600, 10), 700, 701, 702]
    index = build_index(df, shard_rows=250)
    neighbours_df = find_nearest_neighbours(
        index, df.filter("vec_id % 10 = 0 OR vec_id >= 700"), block_rows=30
    )
    assert_same_rows(neighbours_df, plain.nearest(vectors, query_ids, 5))


def test_handles_extreme_magnitudes_and_empty_input(spark):
    df = make_embeddings_df(spark, [(1, [3e200, 4e200]), (2, [1e-200, 0.0])])
    index = build_index(df)
    assert_same_rows(
        find_nearest_neighbours(index, df), [(1, 1, 2, 0.6), (2, 1, 1, 0.6)]
    )
    assert find_nearest_neighbours(index, df.limit(0)).isEmpty()
    assert find_nearest_neighbours(build_index(df.limit(0)), df).isEmpty()
