"""A fitted linear classifier and helpers for scoring DataFrames with it."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import from_arrow_type

from courtform.functions.vectors import make_matrix_reader, get_element_names
from courtform.models.blocks import Blocks
from courtform.runtime import limit_arrow_batch_size, create_small_df

# Scores within this tolerance are tied and resolve to the lower class, so summation order does not affect predictions.
TIE_TOLERANCE = 1e-9

WEIGHTS_SCHEMA = "target_class int, feature string, pos int, weight double"

_PREDICTION_TYPE = pa.struct([("score", pa.float64()), ("prediction", pa.int32())])


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with one row of ``weights`` and one intercept per class in ``classes``.

    A binary model has no ``classes`` and a single row of weights; a positive score predicts a win.
    """

    names: Sequence[str]
    weights: np.ndarray
    intercepts: np.ndarray
    classes: tuple[int, ...] | None = None

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the decision scores, with one row per row of ``weights`` and one column per example."""
        return self.weights @ features.T + self.intercepts[:, None]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted class of each example."""
        return scores_to_classes(self.scores(features), self.classes)

    @classmethod
    def from_rows(cls, weight_rows: Iterable[Row]) -> "LinearModel | None":
        """Rebuild a model from the rows of ``weights_to_df``, or return None if there are no rows."""
        rows = sorted(weight_rows, key=lambda row: (row.target_class or 0, row.pos))
        if not rows:
            return None
        classes = tuple(row.target_class for row in rows if row.pos < 0)
        coefficients = np.array([row.weight for row in rows]).reshape(len(classes), -1)
        feature_names = [row.feature for row in rows[1 : coefficients.shape[1]]]
        return cls(
            feature_names,
            coefficients[:, 1:],
            coefficients[:, 0],
            None if classes == (None,) else classes,
        )


class Learner(Protocol):
    """An estimator that fits linear models to training sets, each given as a collection of part IDs."""

    def fit_each(
        self, blocks: Blocks, training_parts: Mapping[int, Collection[int]]
    ) -> dict[int, LinearModel]:
        """Fit one model per entry of ``training_parts``, skipping entries with no rows."""


def fit(examples: DataFrame, learner: Learner) -> LinearModel | None:
    """Fit a single model to all examples, or return None if there are none."""
    return learner.fit_each(Blocks.of(examples), {0: [0]}).get(0)


def solve_positive(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite linear system by Cholesky decomposition.

    ``np.linalg.solve`` is avoided on purpose. The threaded LU of OpenBLAS 0.3.30, which NumPy 2.3 ships, deadlocks
    in a process that has forked, and starting Spark forks the process.
    """
    lower = np.linalg.cholesky(matrix)
    solution = rhs.astype(float)
    for row in range(len(lower)):
        solution[row] = (solution[row] - lower[row, :row] @ solution[:row]) / lower[
            row, row
        ]
    for row in reversed(range(len(lower))):
        solution[row] = (
            solution[row] - lower[row + 1 :, row] @ solution[row + 1 :]
        ) / lower[row, row]
    return solution


def scores_to_classes(
    scores: np.ndarray, classes: tuple[int, ...] | None
) -> np.ndarray:
    """Convert decision scores to class labels. The first axis of ``scores`` indexes the model's weight rows."""
    if classes is None:
        return (scores[0] > TIE_TOLERANCE).view(np.int8)
    tie_threshold = scores.max(axis=0) - TIE_TOLERANCE
    predictions = np.full(tie_threshold.shape, classes[0], np.int8)
    all_below_threshold = True
    for score, (label, next_label) in zip(scores, pairwise(classes)):
        all_below_threshold = all_below_threshold & (score < tie_threshold)
        predictions += all_below_threshold.view(np.int8) * np.int8(next_label - label)
    return predictions


def weights_to_df(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return one row per class and feature, with each intercept at ``pos`` -1. A binary model has a null class."""
    rows = []
    if model:
        for label, intercept, weights in zip(
            model.classes or [None], model.intercepts, model.weights, strict=True
        ):
            named_weights = zip(
                ["intercept", *model.names], [intercept, *weights], strict=True
            )
            rows += [
                (label, name, pos, weight)
                for pos, (name, weight) in enumerate(named_weights, start=-1)
            ]
    return create_small_df(spark, rows, WEIGHTS_SCHEMA)


def with_prediction(examples: DataFrame, model: LinearModel | None) -> DataFrame:
    """Replace ``features`` with the highest ``score`` and the ``prediction``. Both are null if any feature is null.

    The result is empty if ``model`` is None.
    """
    return with_prediction_by_part(examples, lit(0), {0: model} if model else {})


def with_prediction_by_part(
    examples: DataFrame, part_col: Column, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Like ``with_prediction``, but score each row with its part's model. Parts without a model are dropped."""
    feature_names = get_element_names(examples, "features")
    read_matrix = make_matrix_reader(examples, "features")
    if any(list(model.names) != feature_names for model in models.values()):
        raise ValueError(
            "The model was fitted to other features than the examples have"
        )

    def predict_batch(parts: pa.Array, vectors: pa.Array) -> pa.Array:
        part_ids = parts.to_numpy()
        features = read_matrix(vectors)
        max_scores = np.zeros(len(features))
        predictions = np.zeros(len(features), np.int32)
        for part_id, model in models.items():
            in_part = part_ids == part_id
            scores = model.scores(features[in_part])
            max_scores[in_part], predictions[in_part] = scores.max(
                axis=0
            ), scores_to_classes(scores, model.classes)
        return pa.StructArray.from_arrays(
            [max_scores, predictions],
            fields=list(_PREDICTION_TYPE),
            mask=pa.array(np.isnan(max_scores)),
        )

    outcome = arrow_udf(predict_batch, from_arrow_type(_PREDICTION_TYPE))(
        part_col, "features"
    )
    scored_df = (
        limit_arrow_batch_size(examples)
        .where(part_col.isin(list(models)))
        .withColumn("outcome", outcome)
    )
    return scored_df.select("*", "outcome.*").drop("outcome", "features")
