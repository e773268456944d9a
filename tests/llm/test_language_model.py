"""Tests for the log-bilinear language model and document scoring."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from courtform.llm.language_model import score_documents
from courtform.llm.log_bilinear import LogBilinear, NormalisedScorer
from courtform.llm.ragged import Ragged
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PRIOR = np.array([0.4, 0.3, 0.2, 0.1])
PARAMETERS = np.random.default_rng(0).normal(
    0, 0.5, len(LogBilinear(PRIOR, 3).parameters)
)


def compute_logits(parameters, prev2_id, prev1_id):
    input_embeddings, output_embeddings, position_weights = np.split(
        parameters[:-4].reshape(-1, 3), [4, 8]
    )
    return (
        output_embeddings
        @ (
            input_embeddings[prev2_id] @ position_weights[:3]
            + input_embeddings[prev1_id] @ position_weights[3:]
        )
        + parameters[-4:]
    )


def generate_sentences(seed, num_sentences):
    """Generate a flat word list in a synthetic language whose four word classes cycle in a fixed order."""
    rng = random.Random(seed)
    return [
        f"{word_class}{rng.randrange(5)}"
        for _ in range(num_sentences)
        for word_class in ("who", "does", "what", "where")
    ]


def test_probabilities_match_softmax_over_vocabulary():
    scores = NormalisedScorer(PRIOR, 3, PARAMETERS).log_probabilities(
        Ragged.from_rows([[2, 3, n] for n in range(4)])
    )
    weights = PRIOR * np.exp(compute_logits(PARAMETERS, 2, 3))
    assert np.exp([row[-1] for row in scores]) == pytest.approx(
        weights / weights.sum(), rel=1e-5
    )


def test_gradient_matches_finite_differences_of_noise_contrastive_loss():
    batch = np.array([[0, 0, 1, 1], [0, 1, 2, 2], [1, 2, 3, 3]])
    noise = np.array([0, 0, 2])

    def nce_loss(parameters):
        log_odds = [
            compute_logits(parameters, prev2_id, prev1_id) - np.log(len(noise))
            for prev2_id, prev1_id, _ in batch.T
        ]
        return sum(
            np.logaddexp(0, -row[target]) + np.logaddexp(0, row[noise]).sum()
            for row, target in zip(log_odds, batch[2])
        )

    numerical_gradient = [
        (nce_loss(PARAMETERS + step) - nce_loss(PARAMETERS - step)) / 2e-5
        for step in 1e-5 * np.eye(len(PARAMETERS))
    ]
    assert LogBilinear(PRIOR, 3, PARAMETERS).gradient(batch, noise) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(corpus):
    held_out_words = generate_sentences("held out", 50)
    texts = [
        held_out_words,
        random.Random(0).sample(held_out_words, len(held_out_words)),
        *(generate_sentences(seed, 200) for seed in range(100)),
    ]
    scored_df = score_documents(
        corpus([" ".join(words) for words in texts]), col("doc_id") < 2
    )
    in_order, shuffled = scored_df.filter("held_out").orderBy("doc_id").collect()
    assert in_order.base_score == pytest.approx(shuffled.base_score)
    assert (
        shuffled.score
        < in_order.base_score
        < in_order.score - 0.4 * len(held_out_words)
    )
    assert in_order.score < len(held_out_words) * np.log10(1 / 5)


@pytest.mark.parametrize("max_broadcast_words", [50, 2_000_000])
def test_counts_are_exact_for_edge_case_long_and_duplicate_rows(
    corpus, max_broadcast_words
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200).title() for seed in range(20)),
        generate_text(0, 160_000),
        "w" * 99,
        "w" * 99,
    ]
    ids = [None, *range(len(texts) - 3), 50, 50]
    held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id in ids]
    scored_df = score_documents(
        corpus(texts, ids),
        col("doc_id") % 3 == 0,
        max_broadcast_words=max_broadcast_words,
    )
    expected = [
        (*row, *counts)
        for *row, counts in zip(
            ids, held_out, plain.compute_unigram_scores(texts, held_out)
        )
    ]
    assert_same_rows(scored_df.drop("score"), expected, tolerance=1e-5)
    assert all(-np.inf < row.score < 0 for row in scored_df.collect())


def test_handles_empty_training_set_and_empty_input(corpus):
    [row] = score_documents(corpus(["two words"]), lit(True)).collect()
    assert row[:-1] == (0, True, 3, 0, 0, pytest.approx(0)) and row.score < 0
    assert score_documents(corpus([]), lit(False)).isEmpty()
