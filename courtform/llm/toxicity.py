"""A fastText-style subword toxicity classifier, based on Joulin et al. (2017) and Bojanowski et al. (2017).

Each word is split into hashed character n-grams. A text is represented by the average of its words' n-gram embeddings,
and a linear softmax layer maps that to a probability. Embeddings and softmax weights are trained jointly, so an unseen
misspelling is scored by the n-grams it shares with known words. The text is the only model input.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, log, when, xxhash64

from courtform.llm.ragged import Ragged
from courtform.llm.tasks import broadcast_lazy_singleton, struct_array, make_text_udf
from courtform.llm.words import GOLDEN_RATIO, decode_utf8, to_code_points, is_space
from courtform.llm.workspace import workspace
from courtform.runtime import create_small_df

NGRAM_SIZES = range(3, 8)
BUCKET_BITS = 22
THRESHOLD = 0.3

_IS_WORD_DELIMITER = is_space(np.arange(129)) | np.isin(
    np.arange(129), list(b'.,;:!?"()[]{}')
)
_COUNT_CHUNK_BYTES = 1 << 19
_LEARNING_RATE, _PENALTY = 0.1, 0.0003
# Long texts contain many n-grams by chance, so an occurrence's weight decays with length, to 0.5 at this word count.
_HALF_WEIGHT_WORDS = 100
# G-statistic thresholds: an n-gram is treated as noise below the first and gets full weight from the second.
_LEAST_EVIDENCE, _FULL_EVIDENCE = 4, 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``vectors`` has one embedding per n-gram bucket in ``buckets``; all others are zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as having no known n-grams."""
        get_bucket_lookup = broadcast_lazy_singleton(
            spark, _build_bucket_lookup, self.buckets
        )
        # Averaging commutes with the linear layer, so precompute each n-gram's contribution to the logit margin.
        margins = self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])
        bias = self.bias[1] - self.bias[0]

        def score_texts(texts: Ragged) -> pa.Array:
            indices, frequencies = _build_ngram_bags(texts, get_bucket_lookup())
            return pa.array(
                _sigmoid(
                    Ragged(
                        margins[indices.values] * frequencies, indices.offsets
                    ).sums()
                    + bias
                )
            )

        return make_text_udf(score_texts, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        schema = "buckets array<long>, vectors array<array<double>>, softmax array<array<double>>, bias array<double>"
        row = [
            values.tolist()
            for values in (self.buckets, self.vectors, self.softmax, self.bias)
        ]
        create_small_df(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model from ``path``."""
        buckets, vectors, softmax, bias = map(
            np.array, spark.read.parquet(path).first()
        )
        return cls(
            buckets.astype(np.int64), vectors.reshape(-1, len(softmax)), softmax, bias
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_ngrams: int = 1_024,
    dimensions: int = 8,
    steps: int = 300,
) -> ToxicityModel:
    """Fit a model on the documents for which ``labels.toxic`` is 0 or 1.

    At most ``max_examples`` labelled documents are sampled by id hash. Spark counts their n-grams, and the
    ``max_ngrams`` most associated with the label get embeddings. These two limits bound memory use during training.
    Rows with a null id or label are ignored. Ids are deduplicated, and count as toxic if any of their labels is toxic.
    If there are no toxic examples, the model classifies nothing as toxic.
    """
    spark = documents.sparkSession
    labels_df = labels.filter(col("toxic").cast("int").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels_df = broadcast(
        labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    with workspace(spark, "toxicity") as scratch:
        texts_df = documents.select("doc_id", "text").join(sampled_labels_df, "doc_id")
        examples = scratch.store(
            texts_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        buckets, confidence = _select_predictive_buckets(examples, max_ngrams)
        get_bucket_lookup = broadcast_lazy_singleton(
            spark, _build_bucket_lookup, buckets
        )

        def featurize(texts: Ragged) -> pa.Array:
            indices, frequencies = _build_ngram_bags(texts, get_bucket_lookup())
            return struct_array(
                rows=indices.to_lists(),
                shares=Ragged(frequencies, indices.offsets).to_lists(),
            )

        bag = make_text_udf(featurize, "rows array<int>, shares array<float>")(
            "text"
        ).alias("bag")
        sample = (
            examples.select("doc_id", "toxic", bag)
            .select("doc_id", "toxic", "bag.*")
            .toArrow()
            .sort_by("doc_id")
        )
    indices, frequencies = (
        Ragged.from_lists(sample[name].combine_chunks()) for name in ("rows", "shares")
    )
    # Scaling the frequencies by confidence regularises the embeddings of low-confidence n-grams more strongly.
    scaled_frequencies = frequencies.values * confidence[indices.values]
    targets = sample["toxic"].to_numpy()
    vectors, softmax, bias = _fit_classifier(
        indices, scaled_frequencies, targets, (len(buckets), dimensions), steps
    )
    return ToxicityModel(buckets, vectors * confidence[:, None], softmax, bias)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 if ``score >= threshold``.

    Each row is scored independently on its full text, without a shuffle, so duplicates and null ids are scored too.
    Null and empty texts get the same score, and empty input produces empty output.
    """
    scored_df = documents.withColumn(
        "score", model.score(documents.sparkSession, "text")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(model.score(documents.sparkSession, "text") < threshold)


def _to_delimited_code_points(texts: Ragged) -> Ragged:
    """Return the code points of each lowercased text, with a 0 delimiter on both sides of every word."""
    code_points = to_code_points([text.lower() for text in decode_utf8(texts)]).framed(
        [32], [32]
    )
    return Ragged(
        code_points.values * ~_IS_WORD_DELIMITER[np.minimum(code_points.values, 128)],
        code_points.offsets,
    )


def _count_words(code_points: Ragged) -> np.ndarray:
    starts = np.flatnonzero(
        (code_points.values[:-1] == 0) & (code_points.values[1:] != 0)
    )
    return np.diff(np.searchsorted(starts, code_points.offsets))


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the hash bucket at every position and a mask of the n-grams within a single word."""
    is_word_char = code_points != 0
    hashes = (code_points[:-1] * GOLDEN_RATIO + code_points[1:]) * GOLDEN_RATIO
    within_word = np.ones(len(hashes), bool)
    for size in NGRAM_SIZES:
        hashes = (hashes[:-1] + code_points[size - 1 :]) * GOLDEN_RATIO
        within_word = within_word[:-1] & is_word_char[size - 2 : -1]
        yield (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64), within_word


def _build_bucket_lookup(buckets: np.ndarray) -> np.ndarray:
    lookup = np.full(1 << BUCKET_BITS, -1, np.min_scalar_type(-len(buckets) - 1))
    lookup[buckets] = np.arange(len(buckets))
    return lookup


def _build_ngram_bags(
    texts: Ragged, bucket_lookup: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the embedding indices of each text's known n-grams and their counts divided by its word count."""
    code_points = _to_delimited_code_points(texts)
    matched_keys = []
    for buckets, within_word in _hash_ngrams(code_points.values):
        indices = bucket_lookup.take(buckets)
        positions = np.flatnonzero((indices >= 0) & within_word)
        matched_keys.append(
            Ragged(positions, np.searchsorted(positions, code_points.offsets)).owners()
            << 32
            | indices[positions]
        )
    keys, counts = np.unique(np.concatenate(matched_keys), return_counts=True)
    indices = Ragged(
        keys.astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
    )
    return indices, (counts / _count_words(code_points)[keys >> 32]).astype(np.float32)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's weighted document frequency (x100) in a partition's clean and toxic texts."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for label in (0, 1):
            texts = Ragged.from_texts(
                batch["text"].filter(batch["toxic"].to_numpy() == label)
            )
            for code_points in map(
                _to_delimited_code_points, texts.chunks(_COUNT_CHUNK_BYTES)
            ):
                text_keys = code_points.owners() << BUCKET_BITS
                keys = [
                    (text_keys[: len(buckets)] | buckets)[mask]
                    for buckets, mask in _hash_ngrams(code_points.values)
                ]
                keys, occurrences = np.unique(np.concatenate(keys), return_counts=True)
                word_counts = _count_words(code_points)[keys >> BUCKET_BITS]
                weights = (
                    100
                    * occurrences
                    * _HALF_WEIGHT_WORDS
                    // (word_counts + _HALF_WEIGHT_WORDS)
                )
                np.add.at(
                    counts[label],
                    keys & (1 << BUCKET_BITS) - 1,
                    np.minimum(weights, 100).astype(np.int32),
                )
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": counts[0, seen_buckets],
            "toxic": counts[1, seen_buckets],
        }
    )


def _select_predictive_buckets(
    examples: DataFrame, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with toxic texts by G-test, and a confidence weight of up to 1 for each."""
    total, toxic_total = examples.agg(count("*"), F.sum("toxic")).first()
    if not toxic_total or toxic_total == total:
        return np.zeros(0, np.int64), np.zeros(0)
    counts_df = examples.select("text", "toxic").mapInArrow(
        _count_buckets, "bucket long, clean int, toxic int"
    )
    counts_df = counts_df.groupBy("bucket").agg(
        *((F.sum(name) / 100).alias(name) for name in ("clean", "toxic"))
    )
    toxic = col("toxic")
    clean = col("clean")
    prior = toxic_total / total

    def deviance(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = deviance(toxic, (toxic + clean) * prior) + deviance(
        clean, (toxic + clean) * (1 - prior)
    )
    candidates_df = counts_df.filter(toxic > (toxic + clean) * prior).select(
        "bucket", g_statistic.alias("evidence")
    )
    top_buckets = (
        candidates_df.orderBy(desc("evidence"), "bucket").limit(max_ngrams).toArrow()
    )
    buckets, g_scores = (column.to_numpy() for column in top_buckets.columns)
    # A small sample may not reach the fixed thresholds, so cap them relative to the highest G-statistic.
    max_g_score = g_scores.max(initial=0)
    is_selected = g_scores > min(_LEAST_EVIDENCE, max_g_score / 2)
    return (
        buckets[is_selected],
        np.minimum(g_scores[is_selected] / min(_FULL_EVIDENCE, max_g_score), 1) ** 2,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Return the two-class softmax probability of the positive class, given its logit margin."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit_classifier(
    indices: Ragged,
    frequencies: np.ndarray,
    targets: np.ndarray,
    shape: tuple[int, int],
    steps: int,
) -> list[np.ndarray]:
    """Fit the embeddings, softmax weights and bias by minimising L2-regularised cross-entropy with full-batch Adam."""
    rng = np.random.default_rng(0)
    text_indices = indices.owners()
    prior = (targets.sum() + 0.1) / (len(targets) + 1)
    parameters = [
        rng.normal(0, 0.01, shape),
        rng.normal(0, 0.1, (shape[1], 2)),
        np.log([1 - prior, prior]),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    vectors, softmax, bias = parameters
    for step in range(1, steps + 1 if len(vectors) else 0):
        ngram_logits = vectors @ softmax
        margins = np.bincount(
            text_indices,
            frequencies * (ngram_logits[:, 1] - ngram_logits[:, 0])[indices.values],
            len(indices),
        )
        errors = _sigmoid(margins + bias[1] - bias[0]) - targets
        logit_gradients = np.outer(
            np.bincount(
                indices.values, frequencies * errors[text_indices], len(vectors)
            ),
            [-1, 1],
        )
        gradients = (
            logit_gradients @ softmax.T + _PENALTY * vectors,
            vectors.T @ logit_gradients + _PENALTY * softmax,
            errors.sum() * np.array([-1, 1]),
        )
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= (
                _LEARNING_RATE
                * (m / (1 - 0.9**step))
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return parameters
