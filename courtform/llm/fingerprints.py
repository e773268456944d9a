"""I-Match document fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The *lexicon* is the set of corpus terms whose inverse document frequency is within a band that excludes stop words and
typos. A text's signature is a hash of its sorted distinct lexicon terms, so it ignores order, repetition, case and
noise. Additional signatures use random subsets of the lexicon. A few *wide* subsets each contain two thirds of it and
tolerate small edits. Many disjoint *narrow* subsets, which halve in size at each level, tolerate the removal of whole
paragraphs: for a text of any length, some level has only one or two of its terms in each subset.

Only built-in Spark expressions are used.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    log,
    lower,
    ltrim,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from courtform.llm.salting import unique_column_name
from courtform.llm.workspace import materialize
from courtform.runtime import broadcast_if_small

IDF_BAND = (math.log(10), math.log(2_000))
NARROW_SUBSETS_PER_LEVEL = 8

_HEX_DIGITS = 16


def distinct_terms(text: Column | str) -> Column:
    """Return 64-bit hashes of a text's distinct lowercased alphanumeric terms. Null text yields an empty array."""
    terms = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return array_distinct(transform(terms, lambda term: xxhash64(term)))


def build_idf_lexicon(
    documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the ``term`` hashes whose IDF, ln(total rows / rows with the term), is within ``idf_band`` (inclusive).

    The upper limit bounds the lexicon regardless of corpus size: at most exp(limit) times the mean number of terms per
    text. Duplicate rows and rows without text are counted. Empty input returns an empty lexicon.
    """
    num_docs = documents.count()
    doc_freqs = (
        documents.select(explode(distinct_terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    return materialize(
        doc_freqs.filter(log(num_docs / col("count")).between(*idf_band)).select(
            "term"
        ),
        "lexicon",
    )


def fingerprint_texts(
    texts: DataFrame,
    lexicon: DataFrame,
    key: Sequence[str] = ("doc_id",),
    wide_subsets: int = 4,
    levels: int = 8,
    min_terms: int = 5,
) -> DataFrame:
    """Compute one ``fingerprint`` per ``key``: the full-lexicon signature, followed by one signature per subset.

    Signatures are hexadecimal and joined by ``-``. A subset containing none of the text's terms has an empty signature.
    If a text has fewer than ``min_terms`` lexicon terms (e.g. it is null or empty), its first signature uses all its
    terms, so that unrelated short texts do not match. Null is a valid key, rows with the same key are treated as one
    text, and other columns are ignored. Empty input returns an empty result. Input already partitioned by a subset of
    the key columns is not shuffled.
    """
    if levels > _HEX_DIGITS:
        raise ValueError(f"There can be at most {_HEX_DIGITS} levels of narrow subsets")
    terms_col, pos_col, term_col, hash_col, matched_col = (
        unique_column_name(texts, name)
        for name in ("terms", "place", "term", "whole", "kept")
    )
    tokenized = texts.select(*key, distinct_terms("text").alias(terms_col))
    tokenized = tokenized.withColumn(hash_col, xxhash64(sort_array(terms_col)))
    exploded = tokenized.select(
        *key, hash_col, posexplode_outer(terms_col).alias(pos_col, term_col)
    )
    lookup = broadcast_if_small(lexicon.select(col("term").alias(matched_col)))
    # Keep each text's first row even if its term is not in the lexicon, so that no text is dropped.
    exploded = exploded.join(lookup, col(term_col) == col(matched_col), "left")
    exploded = exploded.filter(
        col(matched_col).isNotNull() | (coalesce(pos_col, lit(0)) == 0)
    )
    grouped = exploded.groupBy(*key).agg(
        sort_array(collect_set(matched_col)).alias(matched_col),
        F.min(hash_col).alias(hash_col),
    )
    base_signature = F.hex(
        when(size(matched_col) >= min_terms, xxhash64(matched_col)).otherwise(
            col(hash_col)
        )
    )
    wide_signatures = [
        _hash_terms(_sample_wide_subset(matched_col, seed))
        for seed in range(wide_subsets)
    ]
    result = grouped.select(
        *key,
        matched_col,
        concat_ws("-", base_signature, *wide_signatures).alias("fingerprint"),
    )
    for level in range(levels):
        *narrow_subsets, remaining_terms = _partition_terms(matched_col, level)
        fingerprint = concat_ws("-", "fingerprint", *map(_hash_terms, narrow_subsets))
        result = result.select(
            *key, remaining_terms.alias(matched_col), fingerprint.alias("fingerprint")
        )
    return result.drop(matched_col)


def fingerprint_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring positions that are empty in both fingerprints."""
    matches = array_compact(
        zip_with(
            split(fingerprint, "-"),
            split(other, "-"),
            lambda left, right: when((left != "") | (right != ""), left == right),
        )
    )
    return try_divide(size(array_remove(matches, False)), size(matches))


def _sample_wide_subset(terms: str, seed: int) -> Column:
    """Deterministically sample about two thirds of the terms using a seeded hash."""
    return F.filter(terms, lambda term: xxhash64(term.bitwiseXOR(seed)) % 3 != 0)


def _partition_terms(terms: str, level: int) -> list[Column]:
    """Split about half of the terms into a level's subsets by one hex digit of their hash. The remainder comes last."""

    def filter_by_digit(start: int, stop: int) -> Column:
        return F.filter(
            terms,
            lambda term: shiftright(term, 4 * level)
            .bitwiseAND(15)
            .isin(*range(start, stop)),
        )

    return [
        filter_by_digit(*bounds)
        for bounds in pairwise([*range(NARROW_SUBSETS_PER_LEVEL + 1), 16])
    ]


def _hash_terms(terms: Column) -> Column:
    """Return a 32-bit hash of sorted terms, or an empty string if there are none.

    The expression references ``terms`` only once, so the filter that produces them is evaluated only once.
    """
    signature, empty_hash = (
        F.hash(array).bitwiseAND(2**32 - 1)
        for array in (terms, F.array().cast("array<long>"))
    )
    return ltrim(F.hex(signature.bitwiseXOR(empty_hash)), lit("0"))
