"""Time-series cross-validation. Any number of ridge variants takes two passes: one for moments, one for evaluation."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame

from courtform.models.blocks import Block, Blocks
from courtform.models.folds import (
    CHRONOLOGICAL_ORDER,
    FOLD_COUNT,
    Fold,
    expanding_folds,
    assign_time_block,
)
from courtform.models.moments import Moments, moments_by_part, pool_moments
from courtform.models.ridge import Ridge
from courtform.runtime import cached, create_small_df


class Predictor(Protocol):
    """A single model that predicts one class per example, or a batch of models that predicts a row of classes."""

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted classes."""


class Trial(NamedTuple):
    """A predictor and the parts to evaluate it on. Correct predictions are summed across trials with the same key."""

    key: int
    parts: frozenset[int]
    predictor: Predictor


class ModelVariant(NamedTuple):
    """A classifier and the names of the features it uses (all by default)."""

    ridge: Ridge = Ridge()
    features: Sequence[str] | None = None


@dataclass(frozen=True)
class FoldedExamples:
    """Examples cached on the executors for repeated evaluation, with the moments of each part."""

    blocks: Blocks
    moments: Mapping[int, Moments]

    def size(self, parts: frozenset[int]) -> int:
        """Return the number of examples in the given parts."""
        return sum(self.moments[part].count for part in parts)

    def count_hits(self, trials: Sequence[Trial]) -> dict[int, np.ndarray]:
        """Count the correct predictions per key and model in a single pass."""

        def count_correct(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            target = block.target.astype(np.int8)[:, None]
            for trial in trials:
                if block.part in trial.parts:
                    predictions = trial.predictor.predict(block.features).reshape(
                        len(target), -1
                    )
                    yield trial.key, np.count_nonzero(predictions == target, axis=0)

        return self.blocks.only(
            frozenset().union(*(trial.parts for trial in trials))
        ).count(count_correct)


@contextmanager
def folded_by_time(
    examples: DataFrame, folds: int = FOLD_COUNT
) -> Iterator[tuple[FoldedExamples, list[Fold]]]:
    """Yield the examples cached in time blocks and their expanding-window folds (none if there are too few examples)."""
    with ExitStack() as stack:
        # Unpersist the DataFrame once the blocks are materialised, so only one copy stays cached during later passes.
        with cached(examples) as cached_df:
            with cached(cached_df.select(*CHRONOLOGICAL_ORDER)) as keys_df:
                block = assign_time_block(keys_df, folds)
            blocks = stack.enter_context(Blocks.of(cached_df, block).held())
        yield FoldedExamples(blocks, moments_by_part(blocks)), (
            [] if block is None else expanding_folds(folds)
        )


def cross_validate(
    examples: DataFrame, variants: Mapping[str, ModelVariant], folds: int = FOLD_COUNT
) -> DataFrame:
    """Return one row per ``variant`` and ``fold``, with ``n_train``, ``n_test`` and ``n_correct``."""
    rows, trials = [], []
    with folded_by_time(examples, folds) as (data, time_folds):
        feature_names = data.blocks.names
        for fold_number, fold in enumerate(time_folds, start=1):
            train_moments = pool_moments(data.moments, fold.train)
            for variant_name, variant in variants.items():
                feature_indices = (
                    None
                    if variant.features is None
                    else [feature_names.index(name) for name in variant.features]
                )
                trials.append(
                    Trial(
                        len(rows),
                        fold.test,
                        variant.ridge.equations(train_moments).solve(
                            feature_names, feature_indices
                        ),
                    )
                )
                rows.append(
                    (
                        variant_name,
                        fold_number,
                        train_moments.count,
                        data.size(fold.test),
                    )
                )
        correct_counts = data.count_hits(trials)
    return create_small_df(
        examples.sparkSession,
        ((*row, correct_counts[key].item()) for key, row in enumerate(rows)),
        "variant string, fold int, n_train long, n_test long, n_correct long",
    )
