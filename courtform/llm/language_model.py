"""Text scoring with a log-bilinear language model trained on the corpus itself.

Texts are split into *tokens* on ASCII whitespace, with A-Z lowercased and an end token appended. The most frequent
words each get a dedicated *symbol*; every other word maps to the symbol of a spelling class based on its first two
bytes. The neural model predicts the symbol, and smoothed counts distribute that symbol's probability over its words,
including one out-of-vocabulary entry. Every word in the corpus thus has its own probability, and they sum to one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from courtform.llm.log_bilinear import (
    BOUNDARY_SYMBOL,
    LogBilinear,
    NormalisedScorer,
    build_trigrams,
)
from courtform.llm.ragged import Ragged
from courtform.llm.salting import salted_lookup_join
from courtform.llm.tasks import (
    broadcast_lazy_singleton,
    struct_array,
    iter_text_chunks,
    make_text_udf,
)
from courtform.llm.words import Words, lower_ascii
from courtform.llm.workspace import materialize, workspace

SMOOTHING = 0.5
SPELLING_CLASSES = 255
END_TOKEN = 0

_TOKENS_PER_COUNT_BATCH = 1 << 22
_SYMBOLS_PER_SHUFFLE = 1 << 19
_ENCODED_SCHEMA = "symbols binary, n_known long, log_counts double, rare array<long>"


def score_documents(
    documents: DataFrame,
    held_out: Column,
    num_word_symbols: int = 768,
    dimensions: int = 16,
    epochs: int = 2,
    max_broadcast_words: int = 2_000_000,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score the full text of every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities: ``base_score`` from smoothed unigram counts alone, and ``score`` from the model.

    Counts are exact and cover all training rows. Words with a relative frequency of at least 1 /
    ``max_broadcast_words`` are broadcast, which caps the broadcast at that many words; the rest are looked up with a
    join. A null or empty text consists of the end token only. Duplicate rows and rows with a null id are counted and
    scored like any other. Other columns are ignored. With no training rows every token is unknown. Empty input returns
    an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    with workspace(spark, "language-model") as ws:
        counts = ws.store(count_tokens(texts.where(~col("held_out"))))
        class_stats = (
            counts.groupBy(col("token").bitwiseAND(255))
            .agg(F.sum("count"), F.count("*"))
            .collect()
        )
        total_tokens = sum(row[1] for row in class_stats)
        vocab_size = sum(row[2] for row in class_stats)
        is_frequent = col("count") >= total_tokens / max_broadcast_words
        frequent = (
            counts.where(is_frequent)
            .toArrow()
            .sort_by([("count", "descending"), ("token", "ascending")])
        )
        vocab_args = (
            frequent["token"].to_numpy(),
            frequent["count"].to_numpy(),
            num_word_symbols,
        )
        masses = Vocabulary(*vocab_args).symbol_masses(class_stats)
        get_vocabulary = broadcast_lazy_singleton(spark, Vocabulary, *vocab_args)

        encoded = make_text_udf(
            lambda chunk: get_vocabulary().encode(chunk), _ENCODED_SCHEMA
        )("text").alias("encoded")
        encoded = texts.select("doc_id", "held_out", encoded).select(
            "doc_id", "held_out", "encoded.*"
        )
        encoded = ws.store(encoded.withColumn("row", monotonically_increasing_id()))
        model = train_model(
            encoded.where(~col("held_out")), masses / masses.sum(), dimensions, epochs
        )

        scored = encoded.select(
            *("row", "doc_id", "held_out", "n_known", "log_counts"),
            (length("symbols") / 2).cast("long").alias("n_tokens"),
            _score_symbols(documents, model, masses).alias("symbol_score"),
        )
        scored = scored.join(
            _aggregate_rare_words(encoded, counts.where(~is_frequent)), "row", "left"
        )
        log_counts = col("log_counts") + coalesce("rare_gain", lit(0.0))
        result = scored.select(
            *("doc_id", "held_out", "n_tokens"),
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (
                log_counts
                - col("n_tokens")
                * math.log10(total_tokens + SMOOTHING * (vocab_size + 1))
            ).alias("base_score"),
            (log_counts + col("symbol_score")).alias("score"),
        )
        return materialize(result, "language-scores")


def tokenize_texts(texts: Ragged) -> Ragged:
    """Tokenize each text into 64-bit hashes. The low byte is the 1-based spelling class, or 0 for the end token."""
    words = Words.split(lower_ascii(texts))
    second_bytes = words.data[words.starts + (words.lengths > 1)]
    classes = (
        words.data[words.starts].astype(np.int64) * 41 + second_bytes
    ) % SPELLING_CLASSES + 1
    return Ragged(
        words.hashes().values.view(np.int64) & ~255 | classes, words.offsets
    ).framed(after=[END_TOKEN])


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token``. Tasks pre-aggregate millions of tokens at a time before the shuffle."""

    def count_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)),
            names=["token", "count"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, chunk in iter_text_chunks(batches):
            buffer.append(tokenize_texts(chunk).values)
            if sum(map(len, buffer)) >= _TOKENS_PER_COUNT_BATCH:
                yield count_buffer(buffer)
                buffer = []
        if buffer:
            yield count_buffer(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


class Vocabulary:
    """Frequent tokens, most frequent first. Symbol 0 is the end token, followed by spelling classes, then words."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, num_word_symbols: int):
        self._tokens, self._counts = tokens, counts
        self._own = np.flatnonzero(tokens != END_TOKEN)[:num_word_symbols]
        # The last entry of the next two arrays is the fallback for rare tokens, whose lookup returns index -1.
        self._log_counts = np.log10(np.append(counts, 0) + SMOOTHING)
        self._symbols = np.zeros(len(tokens) + 1, np.int64)
        self._symbols[self._own] = SPELLING_CLASSES + 1 + np.arange(len(self._own))
        self._index = pd.Index(tokens)

    def symbol_masses(self, class_stats: list[tuple[int, int, int]]) -> np.ndarray:
        """Return each symbol's smoothed count, given ``(class, tokens, distinct tokens)`` for all training text."""
        masses = np.full(SPELLING_CLASSES + 1, SMOOTHING)
        for spelling_class, count, num_distinct in class_stats:
            masses[spelling_class] += count + SMOOTHING * num_distinct * (
                spelling_class != BOUNDARY_SYMBOL
            )
        word_masses = self._counts[self._own] + SMOOTHING
        np.subtract.at(masses, self._tokens[self._own] & 255, word_masses)
        return np.concatenate([masses, word_masses])

    def encode(self, texts: Ragged) -> pa.Array:
        """Encode each text as its ``symbols``, its ``rare`` tokens, and totals that treat those tokens as unseen."""
        tokens = tokenize_texts(texts)
        indices = self._index.get_indexer(tokens.values)
        symbols = np.maximum(self._symbols[indices], tokens.values & 255).astype("<u2")
        rare_tokens = tokens.keep(indices < 0)
        return struct_array(
            symbols=Ragged(symbols, tokens.offsets).to_binary(),
            n_known=tokens.lengths - rare_tokens.lengths,
            log_counts=Ragged(self._log_counts[indices], tokens.offsets).sums(),
            rare=rare_tokens.to_lists(),
        )


def train_model(
    encoded: DataFrame, prior: np.ndarray, dimensions: int, epochs: int
) -> LogBilinear:
    """Train one model replica per partition in each epoch, then average the parameters weighted by token count."""
    model = LogBilinear(prior, dimensions)
    for epoch in range(epochs):
        if len(parameters := _train_averaged_epoch(encoded, model, epoch)):
            model = LogBilinear(prior, dimensions, parameters)
    return model


def _train_averaged_epoch(
    encoded: DataFrame, model: LogBilinear, epoch: int
) -> np.ndarray:
    initial_state = (model.prior, model.dimensions, model.parameters)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = LogBilinear(*initial_state)
        rng = np.random.default_rng([epoch, TaskContext.get().partitionId()])
        symbol_batches = (
            Ragged.from_texts(batch["symbols"]).viewed_as("<u2") for batch in batches
        )
        chunks = (
            build_trigrams(chunk)
            for symbols in symbol_batches
            for chunk in symbols.chunks(_SYMBOLS_PER_SHUFFLE)
        )
        if num_examples := replica.train(chunks, rng):
            indices = np.arange(len(replica.parameters))
            yield pa.record_batch(
                {
                    "place": indices,
                    "value": replica.parameters,
                    "seen": np.full(len(indices), num_examples),
                }
            )

    replica_params = encoded.select("symbols").mapInArrow(
        train_partition, "place long, value float, seen long"
    )
    weighted_mean = F.sum(col("value").cast("double") * col("seen")) / F.sum("seen")
    return (
        replica_params.groupBy("place")
        .agg(weighted_mean.alias("mean"))
        .toArrow()
        .sort_by("place")["mean"]
        .to_numpy()
    )


def _score_symbols(
    documents: DataFrame, model: LogBilinear, masses: np.ndarray
) -> Column:
    """Return the log10 probability of a text's ``symbols``, minus the log10 masses that normalise their word counts."""
    get_scorer = broadcast_lazy_singleton(
        documents.sparkSession,
        NormalisedScorer,
        model.prior,
        model.dimensions,
        model.parameters,
    )
    log_masses = np.log(masses)

    def score_chunk(packed: Ragged) -> pa.Array:
        symbols = packed.viewed_as("<u2")
        token_scores = (
            get_scorer().log_probabilities(symbols).values - log_masses[symbols.values]
        )
        return pa.array(Ragged(token_scores, symbols.offsets).sums() / math.log(10))

    return make_text_udf(score_chunk, "double")("symbols")


def _aggregate_rare_words(encoded: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """For each row, count the rare tokens seen in training and compute the correction to its log10 counts.

    The join is salted to handle skew: a word that is rare in training can still be very common in held-out texts.
    """
    matched = salted_lookup_join(
        encoded.select("row", explode("rare").alias("token")),
        rare_counts,
        ["token"],
        ["row"],
    )
    gain = F.sum(log10(col("count") / SMOOTHING + 1))
    return matched.groupBy("row").agg(
        F.count("*").alias("rare_known"), gain.alias("rare_gain")
    )
