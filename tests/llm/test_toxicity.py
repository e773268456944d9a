"""Tests for the toxicity classifier, using made-up words as stand-ins for real insults."""

import random

import pytest

from courtform.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from courtform.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

TOXIC_WORDS = ["zorglump", "wixfjord", "phlegmwop"]


def insulting(seed, insults=TOXIC_WORDS):
    return " ".join(
        [
            generate_text(seed, 40),
            *random.Random(seed).choices(insults, k=3),
            generate_text(-seed, 20),
        ]
    )


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def collect_predictions(model, df):
    return [
        row.predicted for row in with_toxicity(df, model).orderBy("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        insulting(seed) if seed % 4 == 0 else generate_text(seed, 63)
        for seed in range(200)
    ] + [None, "", generate_text(1, 63)]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(202)] + [
        (4, 1),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, texts, [*range(202), 1]),
        make_labels_df(spark, labels),
        max_examples=150,
    )


def test_generalizes_to_unseen_texts_and_misspellings(model, corpus):
    misspellings = ["ZORGLUMPP!", "wixfjort", "flegmwop,"]
    texts = [
        *map(insulting, range(300, 310)),
        *(insulting(seed, misspellings) for seed in range(310, 320)),
    ]
    assert (
        collect_predictions(
            model, corpus(texts + [generate_text(seed, 60) for seed in range(320, 340)])
        )
        == [1] * 20 + [0] * 20
    )


def test_long_text_is_not_truncated(model, corpus):
    prefix = generate_text("long", 300_000)
    assert collect_predictions(
        model, corpus([prefix, prefix + " zorglump" * 20_000, "x" * 2_000_000])
    ) == [0, 1, 0]


def test_scores_edge_case_and_duplicate_rows_and_preserves_columns(model, corpus):
    df = corpus(
        [*EDGE_CASE_TEXTS, insulting(1), insulting(1)],
        [None, *range(len(EDGE_CASE_TEXTS) - 1), 50, 50],
    )
    scores = [row.score for row in with_toxicity(df, model).collect()]
    assert (
        all(0 <= score < 0.3 for score in scores[:-2])
        and scores[0] == scores[1]
        and scores[-1] == scores[-2] <= 1
    )
    assert drop_toxic(df, model).collect() == df.collect()[:-2]
    assert with_toxicity(corpus([]), model).isEmpty()


def test_save_load_round_trip_preserves_scores(spark, model, corpus, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    df = corpus([insulting(1), generate_text(1, 9)])
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert (
        with_toxicity(df, loaded_model).collect() == with_toxicity(df, model).collect()
    )


@pytest.mark.parametrize(
    ("known", "expected"),
    [([], [0, 0]), ([(0, 0), (1, 0)], [0, 0]), ([(0, 1), (1, 0)], [1, 0])],
)
def test_trains_with_few_or_no_labels(spark, corpus, known, expected):
    df = corpus(["you zorglump", "you there"])
    assert (
        collect_predictions(train_toxicity(df, make_labels_df(spark, known)), df)
        == expected
    )
