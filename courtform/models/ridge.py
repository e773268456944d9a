"""The ridge classifier: penalised least squares on targets of +1 and -1, solved from moments."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from courtform.models.blocks import Blocks
from courtform.models.linear import LinearModel, scores_to_classes, solve_positive
from courtform.models.moments import CLASSES, Moments, moments_by_part, pool_moments


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus ``alpha`` times the squared weights. The intercept is not penalised.

    ``alpha`` may hold one value per feature. With ``one_vs_rest``, each class seen in training gets its own score;
    otherwise the model is binary, with a single score for a win versus all other classes.
    """

    alpha: float | np.ndarray = 1.0
    one_vs_rest: bool = False

    def __post_init__(self) -> None:
        if not np.all(np.asarray(self.alpha) > 0):
            raise ValueError("alpha must be positive")

    def fit_each(
        self, blocks: Blocks, training_parts: Mapping[int, Collection[int]]
    ) -> dict[int, LinearModel]:
        """Fit one model per entry of ``training_parts`` that has rows, all in a single pass."""
        part_moments = moments_by_part(
            blocks.only(set().union(*training_parts.values()))
        )
        train_moments = {
            key: pool_moments(part_moments, parts)
            for key, parts in training_parts.items()
        }
        return {
            key: self.equations(moments).solve(blocks.names)
            for key, moments in train_moments.items()
            if moments
        }

    def equations(self, moments: Moments) -> "NormalEquations":
        """Build the regularised normal equations from the moments of a training set."""
        n_features = moments.width
        classes = (
            tuple(label for label in CLASSES if moments.mean[n_features + label] > 0)
            if self.one_vs_rest
            else None
        )
        target_indices = [n_features + label for label in classes or [1]]
        return NormalEquations(
            gram=moments.scatter[:n_features, :n_features]
            + np.diag(np.broadcast_to(self.alpha, n_features)),
            cross=2 * moments.scatter[:n_features, target_indices],
            feature_mean=moments.mean[:n_features],
            target_mean=2 * moments.mean[target_indices] - 1,
            classes=classes,
        )


@dataclass(frozen=True)
class NormalEquations:
    """The system ``gram @ weights = cross`` on centred data. Slicing it to a feature subset gives that subset's fit."""

    gram: np.ndarray
    cross: np.ndarray
    feature_mean: np.ndarray
    target_mean: np.ndarray
    classes: tuple[int, ...] | None

    def solve(
        self, feature_names: Sequence[str], feature_indices: Sequence[int] | None = None
    ) -> LinearModel:
        """Fit a model on the features at ``feature_indices`` (all by default). Other features get weight 0."""
        feature_indices = list(
            range(len(feature_names)) if feature_indices is None else feature_indices
        )
        weights = np.zeros_like(self.cross)
        weights[feature_indices] = solve_positive(
            self.gram[np.ix_(feature_indices, feature_indices)],
            self.cross[feature_indices],
        )
        return LinearModel(
            feature_names,
            weights.T,
            self.target_mean - self.feature_mean @ weights,
            self.classes,
        )

    def extensions(self, selected: Sequence[int]) -> "Extensions":
        """Fit every model that adds one feature to ``selected``, sharing one block elimination across all of them."""
        selected = list(selected)
        solution = solve_positive(
            self.gram[np.ix_(selected, selected)],
            np.hstack([self.gram[selected], self.cross[selected]]),
        )
        projection, weights = np.hsplit(solution, [len(self.gram)])
        schur_diagonal = self.gram.diagonal() - (self.gram[selected] * projection).sum(
            axis=0
        )
        schur_diagonal[selected] = np.inf
        candidate_weights = np.ascontiguousarray(
            (self.cross - self.gram[:, selected] @ weights).T / schur_diagonal
        )
        intercepts = (
            np.concatenate([self.feature_mean, self.target_mean])
            - self.feature_mean[selected] @ solution
        )
        return Extensions(
            selected, np.vstack([solution, intercepts]), candidate_weights, self.classes
        )


@dataclass(frozen=True)
class Extensions:
    """The candidate models of one forward selection step, one per feature.

    Each model's score is that of the base model on the ``chosen`` features, plus its weight in ``gains`` times the
    residual of the added feature after regressing it on the chosen ones. ``fits`` holds the coefficients that predict
    all features, followed by all base scores, from the chosen features and a constant.
    """

    chosen: list[int]
    fits: np.ndarray
    gains: np.ndarray
    classes: tuple[int, ...] | None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted classes, with one row per example and one column per candidate model."""
        design_matrix = np.column_stack(
            [features[:, self.chosen], np.ones(len(features))]
        )
        fitted_features, base_scores = np.hsplit(
            design_matrix @ self.fits, [features.shape[1]]
        )
        scores = (features - fitted_features) * self.gains[:, None, :]
        scores += base_scores.T[:, :, None]
        return scores_to_classes(scores, self.classes)
