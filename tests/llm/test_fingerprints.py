"""Tests for I-Match fingerprints."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from courtform import runtime
from courtform.llm.fingerprints import (
    build_idf_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from courtform.runtime import create_small_df
from tests.compare import assert_same_rows, to_row_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

TEXTS = [f"the {generate_text(seed, 300)}" for seed in range(60)]
IDF_RANGE = (math.log(3.1), math.log(31))
DOCUMENT_FREQUENCIES = Counter(term for text in TEXTS for term in set(text.split()))
TERMS = sorted(
    term
    for term, count in DOCUMENT_FREQUENCIES.items()
    if IDF_RANGE[0] <= math.log(len(TEXTS) / count) <= IDF_RANGE[1]
)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_idf_lexicon(make_documents_df(spark, TEXTS), IDF_RANGE)


@pytest.fixture
def prints(corpus, lexicon):
    return lambda texts: [
        row.fingerprint
        for row in sorted(fingerprint_texts(corpus(texts), lexicon).collect())
    ]


def test_lexicon_contains_only_terms_in_idf_range(spark, lexicon):
    expected_df = create_small_df(spark, zip(TERMS), "term string").select(
        xxhash64("term")
    )
    assert "the" not in TERMS and len(TERMS) > 500
    assert_same_rows(lexicon, to_row_tuples(expected_df))


def test_fingerprint_depends_only_on_set_of_lexicon_terms(prints):
    text = TEXTS[0]
    new_term = next(term for term in TERMS if term not in text.split())
    equivalent_texts = [
        text,
        text.upper(),
        ", ".join(reversed(text.split())),
        f"{text} the t7po",
        f"{text} " * 1000,
    ]
    *equivalent_fingerprints, changed_fingerprint = prints(
        [*equivalent_texts, f"{equivalent_texts[-1]} {new_term}"]
    )
    assert (
        len(set(equivalent_fingerprints)) == 1
        and changed_fingerprint not in equivalent_fingerprints
    )


def test_similarity_decreases_as_more_words_are_replaced(spark, prints):
    original_words = TEXTS[0].split()
    replacement_words = TEXTS[1].split()
    fingerprints = prints(
        [
            " ".join(replacement_words[:num_replaced] + original_words[num_replaced:])
            for num_replaced in (0, 8, 100, 301)
        ]
    )
    pairs_df = create_small_df(
        spark,
        [(fingerprints[0], other) for other in fingerprints],
        "one string, other string",
    )
    identical, small_edit, large_edit, unrelated = (
        row[0]
        for row in pairs_df.select(fingerprint_similarity("one", "other")).collect()
    )
    assert 1 == identical > small_edit > large_edit >= unrelated and unrelated < 0.1


def test_term_is_sampled_into_wide_subsets_and_at_most_one_narrow_subset(prints):
    membership = np.array(
        [
            [bool(signature) for signature in fingerprint.split("-")[1:]]
            for fingerprint in prints(TERMS)
        ]
    )
    wide = membership[:, :4]
    narrow = membership[:, 4:].reshape(len(TERMS), 8, 8)
    assert wide.mean(axis=0) == pytest.approx(2 / 3, abs=0.08)
    assert narrow.sum(axis=(1, 2)).max() == 1
    assert narrow.sum(axis=2).mean(axis=0) == pytest.approx(
        0.5 ** np.arange(1, 9), abs=0.06
    )


@pytest.mark.parametrize("words", [30, 300])
def test_text_still_matches_after_one_third_is_replaced(spark, prints, words):
    originals = [text.split()[:words] for text in TEXTS]
    edited = [
        text[: -words // 3] + next_text[: words // 3]
        for text, next_text in pairwise(originals)
    ]
    original_fingerprints, edited_fingerprints = (
        prints([" ".join(text) for text in texts]) for texts in (originals, edited)
    )
    df = create_small_df(
        spark,
        zip(original_fingerprints, edited_fingerprints, original_fingerprints[1:]),
        "own string, edited string, other string",
    )
    assert (
        df.where(
            fingerprint_similarity("own", "edited")
            > fingerprint_similarity("own", "other")
        ).count()
        >= len(edited) - 1
    )


def test_handles_edge_case_texts_duplicate_rows_and_null_keys(corpus, lexicon, prints):
    fingerprints = prints(EDGE_CASE_TEXTS)
    assert (
        len(set(fingerprints[:3])) == 1
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    result_df = fingerprint_texts(
        corpus([TEXTS[0], TEXTS[0], TEXTS[0], None], [1, 1, None, 2]), lexicon
    )
    [expected] = prints(TEXTS[:1])
    assert_same_rows(result_df, [(1, expected), (None, expected), (2, fingerprints[0])])
    assert {
        row[0]
        for row in result_df.select(
            fingerprint_similarity("fingerprint", "fingerprint")
        ).collect()
    } == {1}
    assert fingerprint_texts(corpus([]), build_idf_lexicon(corpus([]))).isEmpty()


def test_plan_has_no_python_udfs_and_does_not_broadcast_large_lexicon(
    spark, corpus, lexicon, prints, monkeypatch, capsys
):
    expected = prints(TEXTS[:5])
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    with runtime.session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        fingerprint_texts(corpus(TEXTS[:5]), lexicon).explain()
        assert prints(TEXTS[:5]) == expected
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Broadcast")
    )
