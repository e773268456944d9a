"""Greedy forward feature selection by cross-validated accuracy.

Selecting 30 of 400 features takes about 35,000 fits. All are derived from one pass that computes the moments, and each
step adds a single pass that evaluates every candidate in every fold. Candidates are ranked by their integer count of
correct predictions, with ties broken by feature position, so the result does not depend on partitioning.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from courtform.models.folds import FOLD_COUNT, Fold
from courtform.models.moments import pool_moments
from courtform.models.ridge import Ridge
from courtform.models.validation import FoldedExamples, Trial, folded_by_time
from courtform.runtime import create_small_df

FEATURES_TO_SELECT = 30


class Candidate(NamedTuple):
    """A candidate feature and the model's cross-validated accuracy with that feature added."""

    feature: str
    pos: int
    n_correct: int
    accuracy: float


class SelectionProblem(NamedTuple):
    """The classifier and cross-validation folds for one feature selection run."""

    ridge: Ridge
    folds: Sequence[Fold]


def rank_features(
    examples: DataFrame, ridge: Ridge = Ridge(), n_folds: int = FOLD_COUNT
) -> list[Candidate]:
    """Rank all features by the cross-validated accuracy of a single-feature model, best first."""
    with folded_by_time(examples, n_folds) as (data, time_folds):
        return (
            _CandidateRanker(data, {0: SelectionProblem(ridge, time_folds)}).rank(
                {0: []}
            )[0]
            if time_folds
            else []
        )


def forward_select(
    examples: DataFrame,
    count: int = FEATURES_TO_SELECT,
    ridge: Ridge = Ridge(),
    n_folds: int = FOLD_COUNT,
) -> list[Candidate]:
    """Return up to ``count`` features in selection order. Selection does not stop early if accuracy drops."""
    with folded_by_time(examples, n_folds) as (data, time_folds):
        return (
            forward_select_many(data, {0: SelectionProblem(ridge, time_folds)}, count)[
                0
            ]
            if time_folds
            else []
        )


def forward_select_many(
    data: FoldedExamples, problems: Mapping[int, SelectionProblem], count: int
) -> dict[int, list[Candidate]]:
    """Run several forward selections on the same examples, sharing each pass over the data."""
    ranker = _CandidateRanker(data, problems)
    selected: dict[int, list[Candidate]] = {key: [] for key in problems}
    for _ in range(min(count, len(data.blocks.names)) if problems else 0):
        rankings = ranker.rank(
            {
                key: [candidate.pos for candidate in candidates]
                for key, candidates in selected.items()
            }
        )
        for key, ranking in rankings.items():
            selected[key].append(ranking[0])
    return selected


def names_in_column_order(candidates: Sequence[Candidate]) -> list[str]:
    """Return the candidates' feature names, ordered by position in the feature vector."""
    return [
        candidate.feature
        for candidate in sorted(candidates, key=lambda candidate: candidate.pos)
    ]


def candidates_to_df(
    spark: SparkSession, candidates: Sequence[Candidate], numbered_as: str = "step"
) -> DataFrame:
    """Return the candidates as a DataFrame ordered by ``pos``, with their 1-based list index in column ``numbered_as``."""
    ranked = sorted(enumerate(candidates, start=1), key=lambda entry: entry[1].pos)
    rows = ((rank, *candidate) for rank, candidate in ranked)
    return create_small_df(
        spark,
        rows,
        f"{numbered_as} int, feature string, pos int, n_correct long, accuracy double",
    )


class _CandidateRanker:
    def __init__(
        self, data: FoldedExamples, problems: Mapping[int, SelectionProblem]
    ) -> None:
        self.data = data
        self.tested = {
            key: sum(data.size(fold.test) for fold in problem.folds)
            for key, problem in problems.items()
        }
        self.systems = [
            (
                key,
                fold.test,
                problem.ridge.equations(pool_moments(data.moments, fold.train)),
            )
            for key, problem in problems.items()
            for fold in problem.folds
        ]

    def rank(self, selected: Mapping[int, Sequence[int]]) -> dict[int, list[Candidate]]:
        """For each problem, rank the features not yet ``selected`` by the accuracy after adding them, best first."""
        trials = [
            Trial(key, test_parts, equations.extensions(selected[key]))
            for key, test_parts, equations in self.systems
        ]
        return {
            key: [
                Candidate(
                    self.data.blocks.names[pos],
                    pos,
                    int(n_correct[pos]),
                    int(n_correct[pos]) / self.tested[key],
                )
                for pos in np.argsort(-n_correct, kind="stable").tolist()
                if pos not in selected[key]
            ]
            for key, n_correct in self.data.count_hits(trials).items()
        }
